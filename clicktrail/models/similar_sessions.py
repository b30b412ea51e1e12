"""Session-based kNN (Jannach and Ludewig, 2017): score items using the sessions most similar to a request.

Requests are processed in blocks by ``session_blocks``. Those too large for a block, because they match too many
sessions or a very long one, fall back to joins. Both paths return the same rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.baskets import MAX_NARROW
from clicktrail.operators.ranking import top_k
from clicktrail.operators.requests import top_n_by_score
from clicktrail.operators.session_blocks import recommend_in_blocks, posting_list_volume
from clicktrail.partitioning import repartition_for_fanout
from clicktrail.sources.scratch import materialize

_SESSION_COLUMNS = ["user_id", "start_ts", "length"]

# Maximum ``posting_list_volume``, summed over all seeds, for a request to be processed in a block.
_MAX_REQUEST_VOLUME = 2_000_000


def _latest_first() -> list[Column]:
    return [F.desc("start_ts"), F.asc("user_id")]


def _cosine(n_shared: Column | str) -> Column:
    return F.sqrt(F.pow(n_shared, 2) / F.col("length") / F.col("n_seeds"))


def _get_latest_sessions(sessions: DataFrame, recent: int) -> DataFrame:
    """Build a posting list of the latest ``recent`` sessions for each ``item_id``."""
    session_items = sessions.select(
        *_SESSION_COLUMNS, F.explode("items").alias("item_id")
    )
    latest_sessions = top_k(session_items, ["item_id"], _latest_first(), recent)
    return latest_sessions.groupBy("item_id").agg(
        F.collect_list(F.struct(*_SESSION_COLUMNS)).alias("sessions")
    )


def _build_candidate_pool(
    seeds: DataFrame, posting_lists: DataFrame, recent: int
) -> DataFrame:
    """Pair each request with the latest ``recent`` sessions per seed, with bounds on the number of shared seeds.

    The lower bound ``at_least`` counts the seeds whose posting lists include the session. The session can contain
    another seed only if that seed's list is full, and so may have been truncated.
    """
    flagged_lists = posting_lists.withColumn("full", F.size("sessions") == recent)
    upper_bound = F.least(F.col("n_full") + F.count_if(~F.col("full")), "length")
    return (
        repartition_for_fanout(seeds.join(flagged_lists, "item_id"), "query_id")
        .withColumn("n_full", F.count_if("full").over(Window.partitionBy("query_id")))
        .select("query_id", "n_seeds", "n_full", "full", F.inline("sessions"))
        .groupBy("query_id", "n_seeds", "n_full", *_SESSION_COLUMNS)
        .agg(F.count("*").alias("at_least"), upper_bound.alias("at_most"))
    )


def _find_nearest_sessions(
    candidates: DataFrame, requests: DataFrame, sessions: DataFrame, similar: int
) -> DataFrame:
    """Return the nearest ``similar`` sessions per request, intersecting item lists only when the bounds differ."""
    lower_bound_window = Window.partitionBy("query_id").orderBy(
        _cosine("at_least").desc()
    )
    pruning_threshold = F.nth_value(_cosine("at_least"), similar).over(
        lower_bound_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_exact = F.col("at_least") == F.col("at_most")
    n_shared = F.when(is_exact, F.col("at_least")).otherwise(
        F.size(F.array_intersect("seeds", "items"))
    )
    scored_sessions = (
        candidates.withColumn("bar", F.coalesce(pruning_threshold, F.lit(0.0)))
        .filter(_cosine("at_most") >= F.col("bar"))
        .join(requests.select("query_id", "seeds"), "query_id")
        .join(sessions, _SESSION_COLUMNS)
        .select(
            "query_id",
            "n_seeds",
            *_SESSION_COLUMNS,
            _cosine(n_shared).alias("similarity"),
        )
    )
    return top_k(
        scored_sessions, ["query_id"], [F.desc("similarity"), *_latest_first()], similar
    )


def _compute_votes(
    nearest_sessions: DataFrame, sessions: DataFrame, top_n: int, max_narrow: int
) -> DataFrame:
    """Return the votes that can affect the result: ``query_id``, ``item_id`` and the source session's ``similarity``.

    If a request's longest session exceeds ``max_narrow``, it is not fully exploded per request. Items unique to that
    session all tie, so only its lowest ids can be selected. Items from the other sessions are matched to it by a join.
    """
    vote_columns = ["query_id", "item_id", "similarity"]

    def explode_votes(neighbors: DataFrame) -> DataFrame:
        return (
            neighbors.join(sessions, _SESSION_COLUMNS)
            .withColumn("item_id", F.explode("items"))
            .select(*vote_columns)
        )

    oversized_sessions = sessions.filter(F.col("length") > max_narrow)
    if oversized_sessions.isEmpty():
        return explode_votes(nearest_sessions)

    is_longest = (
        F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("length"), "rank")
        )
        == 1
    )
    nearest_sessions = materialize(
        nearest_sessions.withColumn(
            "unlisted", is_longest & (F.col("length") > max_narrow)
        )
    )
    exploded_votes = explode_votes(nearest_sessions.filter(~F.col("unlisted")))
    longest_sessions = nearest_sessions.filter("unlisted")
    lowest_ids = F.explode(F.slice("items", 1, F.col("n_seeds") + top_n))
    lookup_votes = (
        exploded_votes.select("query_id", "item_id")
        .union(
            longest_sessions.join(oversized_sessions, _SESSION_COLUMNS).select(
                "query_id", lowest_ids
            )
        )
        .distinct()
        .join(longest_sessions, "query_id")
        .join(
            oversized_sessions.select(
                *_SESSION_COLUMNS, F.explode("items").alias("item_id")
            ),
            [*_SESSION_COLUMNS, "item_id"],
        )
    )
    return exploded_votes.union(lookup_votes.select(*vote_columns))


def _recommend_with_joins(
    requests: DataFrame,
    posting_lists: DataFrame,
    sessions: DataFrame,
    top_n: int,
    recent: int,
    similar: int,
    max_narrow: int,
) -> DataFrame:
    seeds = requests.select(
        "query_id",
        F.size("seeds").alias("n_seeds"),
        F.explode("seeds").alias("item_id"),
    )
    nearest_sessions = _find_nearest_sessions(
        _build_candidate_pool(seeds, posting_lists, recent), requests, sessions, similar
    )
    scores = (
        _compute_votes(nearest_sessions, sessions, top_n, max_narrow)
        .join(seeds, ["query_id", "item_id"], "left_anti")
        .groupBy("query_id", "item_id")
        .agg(F.sum("similarity").alias("score"))
    )
    return top_n_by_score(scores, "query_id", top_n)


def _find_fallback_requests(
    requests: DataFrame, posting_lists: DataFrame, max_narrow: int
) -> DataFrame:
    """Return each ``query_id`` that is duplicated, or whose posting lists exceed the volume or session length limit."""
    list_sizes = posting_lists.select(
        "item_id",
        posting_list_volume().alias("volume"),
        F.array_max("sessions.length").alias("longest"),
    )
    sizes_by_request = (
        requests.select("query_id", F.explode("seeds").alias("item_id"))
        .join(list_sizes, "item_id")
        .groupBy("query_id")
    )
    oversized_flags = sizes_by_request.agg(
        (
            (F.sum("volume") > _MAX_REQUEST_VOLUME) | (F.max("longest") > max_narrow)
        ).alias("is_unfit")
    )
    duplicate_flags = requests.groupBy("query_id").agg(F.count("*") > 1)
    return oversized_flags.union(duplicate_flags).filter("is_unfit").select("query_id")


def by_similar_sessions(
    requests: DataFrame,
    sequences: DataFrame,
    top_n: int = 5,
    recent: int = 100,
    similar: int = 20,
    max_narrow: int = MAX_NARROW,
) -> DataFrame:
    """Return ``query_id``, ``rec_rank``, ``item_id`` and ``score`` for the top unseen items, in the catalog or not.

    Each request is compared with the latest ``recent`` sessions of each seed. The nearest ``similar`` sessions by
    cosine similarity then add that similarity to the scores of their items.
    """
    sessions = materialize(
        sequences.select(
            "user_id", "start_ts", F.size("item_ids"), F.sort_array("item_ids")
        ).toDF(*_SESSION_COLUMNS, "items")
    )
    requests = requests.select(
        "query_id", F.array_distinct(F.array_compact("item_ids")).alias("seeds")
    )
    requests = requests.filter(F.col("query_id").isNotNull())
    posting_lists = materialize(_get_latest_sessions(sessions, recent))
    fallback_ids = materialize(
        _find_fallback_requests(requests, posting_lists, max_narrow)
    )
    if fallback_ids.isEmpty():
        return recommend_in_blocks(requests, posting_lists, sessions, top_n, similar)
    block_requests, fallback_requests = (
        requests.join(fallback_ids, "query_id", how)
        for how in ("left_anti", "left_semi")
    )
    fallback_results = _recommend_with_joins(
        fallback_requests, posting_lists, sessions, top_n, recent, similar, max_narrow
    )
    return recommend_in_blocks(
        block_requests, posting_lists, sessions, top_n, similar
    ).unionByName(fallback_results)
