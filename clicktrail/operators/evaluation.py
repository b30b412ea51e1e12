"""Leave-last-out evaluation: a session's last item is the target, and the items before it are the seeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.errors import require_columns
from clicktrail.functions.text import parse_id, parse_id_list
from clicktrail.operators.requests import empty_if_null, with_answers
from clicktrail.sources.scratch import materialize

TEST_SESSION_COLUMNS = ["session_id", "user_id", "session_items"]


def parse_sessions(test_sessions: DataFrame) -> DataFrame:
    """Add ``item_ids``, the valid ids parsed from the ``session_items`` string."""
    require_columns(test_sessions, TEST_SESSION_COLUMNS, "the table of test sessions")
    return test_sessions.withColumn(
        "item_ids", empty_if_null(parse_id_list("session_items"))
    )


def skipped_sessions(sequences: DataFrame) -> DataFrame:
    """Return sessions too short to provide both a seed and a target, with their length as ``n_ids``."""
    return (
        sequences.withColumn("n_ids", F.size("item_ids"))
        .filter("n_ids < 2")
        .drop("item_ids")
    )


def leave_last_out(sequences: DataFrame) -> DataFrame:
    """Keep sessions with at least two items and move the last item from ``item_ids`` to ``target``."""
    length = F.size("item_ids")
    return sequences.filter(length >= 2).select(
        "session_id",
        "user_id",
        F.slice("item_ids", 1, length - 1).alias("item_ids"),
        F.element_at("item_ids", -1).alias("target"),
    )


def holdout_cases(sequences: DataFrame) -> DataFrame:
    """Materialize ``leave_last_out`` as requests with a surrogate ``query_id``, so sessions need no unique key."""
    return materialize(
        leave_last_out(sequences).withColumn(
            "query_id", F.monotonically_increasing_id()
        )
    )


def score_cases(cases: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Add the ``recommended`` list and a ``hit`` flag to each case. Cases without recommendations are misses."""
    return with_answers(cases, recommendations).withColumn(
        "hit", F.array_contains("recommended", F.col("target"))
    )


def _hit_metrics(is_hit: Column | str) -> list[Column]:
    hits, total = F.count_if(is_hit), F.count("*")
    return [
        hits.alias("hits"),
        total.alias("total"),
        F.try_divide(hits, total).alias("hit_rate"),
    ]


def hit_rate(scored: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``hits``, ``total`` and ``hit_rate``, overall or by ``keys``. The rate is null if there are no cases."""
    return scored.groupBy(*keys).agg(*_hit_metrics("hit"))


def metrics_by_cutoff(scored: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Compute hit rate and mean reciprocal rank (MRR) at each of the ``cutoffs``."""
    rank = F.array_position("recommended", F.col("target"))

    def metrics_at(cutoff: int) -> Column:
        is_hit = rank.between(1, cutoff)
        reciprocal_rank = F.when(is_hit, F.try_divide(F.lit(1), rank)).otherwise(0.0)
        return F.struct(
            F.lit(cutoff).alias("cutoff"),
            *_hit_metrics(is_hit),
            F.avg(reciprocal_rank).alias("mrr")
        )

    return scored.agg(F.array(*map(metrics_at, cutoffs)).alias("metrics")).select(
        F.inline("metrics")
    )


def hit_rate_by_segment(
    scored: DataFrame, catalog: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the hit rate separately by user country, target category and seed count."""
    n_seeds = F.size("item_ids")
    categories = catalog.select(
        F.col("item_id").alias("target"), F.col("category").alias("target_category")
    )
    segments = (
        scored.select(
            parse_id("user_id").alias("user_id"),
            F.when(n_seeds == 1, "1")
            .when(n_seeds <= 4, "2-4")
            .otherwise("5+")
            .alias("seed_count"),
            "target",
            "hit",
        )
        .join(users, "user_id", "left")
        .join(categories, "target", "left")
        .unpivot(
            "hit",
            ["country", "target_category", "seed_count"],
            "segment_kind",
            "segment",
        )
    )
    return hit_rate(segments, "segment_kind", "segment")


def coverage(recommendations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the number of distinct recommended items and the Gini coefficient of exposure per category.

    Items are grouped into a histogram by exposure. The sum of pairwise differences is derived from the item counts
    below and above each bin, and E total exposures produce at most about ``sqrt(2 E)`` bins.
    """
    exposure = F.col("exposure")
    item_count = F.col("items")
    category_window = Window.partitionBy("category")
    running_count = F.sum(item_count).over(category_window.orderBy(exposure))
    below_minus_above = (running_count - item_count) - (
        F.sum(item_count).over(category_window) - running_count
    )
    histogram = (
        catalog.join(recommendations.groupBy("item_id").count(), "item_id", "left")
        .groupBy("category", F.coalesce("count", F.lit(0)).alias("exposure"))
        .agg(F.count("*").alias("items"))
        .withColumn(
            "differences", (exposure * item_count).cast("double") * below_minus_above
        )
    )
    n_items = F.sum(item_count)
    exposures = F.sum(exposure * item_count)
    return histogram.groupBy("category").agg(
        n_items.alias("n_items"),
        F.sum(F.when(exposure > 0, item_count).otherwise(0)).alias("n_shown"),
        exposures.alias("exposures"),
        F.try_divide(F.sum("differences"), n_items.cast("double") * exposures).alias(
            "gini"
        ),
    )
