"""Transformations shared by all recommenders.

*Requests* have a unique ``query_id`` and ``item_ids``, the items visited so far (the *seeds*), in order.
*Answers* have a ``query_id`` and ``recommended``, an array of item ids in rank order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.errors import require_columns
from clicktrail.functions.numbers import rank_key
from clicktrail.operators.ranking import SortOrder, ordered_list, top_k
from clicktrail.partitioning import prepare_skew_join_lookup
from clicktrail.sources.scratch import materialize

# Summed similarity scores are rounded to this many decimal places for ranking.
SCORE_DECIMALS = 9

# Extra shortlist entries that allow for filtering out items a request has already seen.
SHORTLIST_BUFFER_SIZE = 256


def empty_if_null(ids: Column | str) -> Column:
    """Replace a null id array with an empty array."""
    return F.coalesce(ids, F.array().cast("array<long>"))


def explode_seeds(requests: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per non-null seed, with ``query_id``, a 0-based ``seed_pos`` and ``item_id``."""
    require_columns(requests, ["query_id", "item_ids"], "the request table")
    seeds = requests.select(
        "query_id", *extra_cols, F.posexplode("item_ids").alias("seed_pos", "item_id")
    )
    return seeds.filter(F.col("item_id").isNotNull())


def serve_from_shortlists(
    requests: DataFrame,
    top_n: int,
    shortlist_fn: Callable[[int], DataFrame],
    serve_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Call ``serve_fn(requests, shortlists)`` with truncated rankings that leave each request ``top_n`` unseen items.

    ``shortlist_fn(depth)`` builds the table of ``shortlist`` arrays. The few requests that have seen too much of a
    default-depth shortlist are served from deeper ones, so they do not affect the query plan for the rest.
    """
    require_columns(requests, ["query_id", "item_ids"], "the request table")
    depth = top_n + SHORTLIST_BUFFER_SIZE
    shortlists = materialize(shortlist_fn(depth))
    truncated = shortlists.filter(F.array_size("shortlist") == depth).select(
        F.xxhash64("shortlist").alias("list"), F.explode("shortlist").alias("item_id")
    )
    seen = explode_seeds(
        requests.filter(F.array_size("item_ids") > SHORTLIST_BUFFER_SIZE)
    ).join(truncated, "item_id")
    seen = seen.groupBy("query_id", "list").agg(
        F.count_distinct("item_id").alias("n_held")
    )
    overflow_ids = seen.filter(F.col("n_held") > SHORTLIST_BUFFER_SIZE).select(
        "query_id"
    )
    if overflow_ids.isEmpty():
        return serve_fn(requests, shortlists)

    overflow = materialize(requests.join(overflow_ids, "query_id", "left_semi"))
    [max_seen] = overflow.agg(F.max(F.array_size(F.array_distinct("item_ids")))).first()
    regular = requests.join(overflow, "query_id", "left_anti")
    return serve_fn(regular, shortlists).unionByName(
        serve_fn(overflow, materialize(shortlist_fn(top_n + max_seen)))
    )


def build_shortlists(
    df: DataFrame, keys: Sequence[str], order: SortOrder, depth: int
) -> DataFrame:
    """Collect the top ``depth`` items per group into a ``shortlist`` array."""
    top_items = top_k(df, keys, order, depth)
    return prepare_skew_join_lookup(
        top_items.groupBy(*keys).agg(ordered_list("item_id", "rank").alias("shortlist"))
    )


def take_unseen_items(shortlist: Column | str, top_n: int) -> Column:
    """Return the first ``top_n`` shortlist ids that are not in the row's ``item_ids``."""
    seen = empty_if_null("item_ids")
    return F.slice(
        F.array_except(
            F.slice(empty_if_null(shortlist), 1, F.size(seen) + top_n), seen
        ),
        1,
        top_n,
    )


def top_n_by_score(scores: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` items with the highest ``score`` per ``key``, breaking ties by lowest id."""
    order = [rank_key("score", SCORE_DECIMALS).desc(), "item_id"]
    return top_k(scores, [key], order, top_n, "rec_rank").select(
        key, "rec_rank", "item_id", "score"
    )


def group_into_answers(recommendations: DataFrame) -> DataFrame:
    """Aggregate rows of ``query_id``, ``rec_rank`` and ``item_id`` into one answer per request."""
    return recommendations.groupBy("query_id").agg(
        ordered_list("item_id", "rec_rank").alias("recommended")
    )


def with_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Left-join ``recommended`` onto the requests, defaulting to an empty array when there is no answer."""
    joined = requests.join(
        answers.select("query_id", "recommended"), "query_id", "left"
    )
    return joined.withColumn("recommended", empty_if_null("recommended"))


def explode_answers(answers: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode answers into rows of ``query_id``, a 1-based ``rec_rank``, ``item_id`` and ``extra_cols``."""
    exploded = answers.select(
        "*", F.posexplode("recommended").alias("index", "item_id")
    )
    return exploded.select(
        "query_id", (F.col("index") + 1).alias("rec_rank"), "item_id", *extra_cols
    )
