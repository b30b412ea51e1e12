"""Approximate distinct user counts, quantiles and heavy hitters using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.times import week_start, utc_date
from clicktrail.operators.dimensions import with_category
from clicktrail.operators.sessions import filter_complete_visits, summarize_sessions

_HEAVY_HITTER_COLUMNS = {"user": "user_id", "item": "item_id"}


def daily_audience_sketches(
    visits: DataFrame, catalog: DataFrame, precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of user ids per ``day`` and ``category``.

    At the default precision a sketch takes at most 16 KiB and has a standard error of 0.8%.
    """
    return (
        with_category(filter_complete_visits(visits), catalog)
        .groupBy(utc_date("unix_ts").alias("day"), "category")
        .agg(F.hll_sketch_agg("user_id", precision).alias("sketch"))
    )


def audience_sizes(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users per category at daily, weekly and all-time grain."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "all": F.lit(None).cast("date"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(["category", "sketch"], list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start", "category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"))
    )


def session_quantiles(
    visits: DataFrame,
    users: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate clean session length and duration percentiles by country, with relative rank error ``1 / accuracy``."""
    metrics = {
        "length": F.col("n_visits"),
        "seconds": F.col("end_ts") - F.col("start_ts"),
    }
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        summarize_sessions(visits)
        .join(users, "user_id", "left")
        .withColumns(metrics)
        .unpivot("country", list(metrics), "metric", "value")
        .groupBy("country", "metric")
        .agg(F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"))
        .select("country", "metric", F.explode("estimates").alias("pct", "estimate"))
    )


def heavy_hitters(visits: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the users and items that account for at least ``min_share`` of the non-null values in their id column.

    The first pass keeps about ``2 / min_share`` candidates per kind in a frequent-items sketch, which has no false
    negatives. The second pass broadcasts those few ids and counts only them, so neither pass shuffles the log.
    """
    columns = list(_HEAVY_HITTER_COLUMNS.values())
    totals = visits.agg(*(F.count(column).alias(column) for column in columns))

    def find_frequent_ids(kind: str, column: str) -> DataFrame:
        ids = visits.select(F.col(column).alias("key_id")).dropna()
        candidates = ids.freqItems(["key_id"], min_share / 2).select(
            F.explode("key_id_freqItems").alias("key_id")
        )
        return (
            ids.join(F.broadcast(candidates), "key_id", "left_semi")
            .groupBy(F.lit(kind).alias("kind"), "key_id")
            .agg(F.count("*").alias("approx_visits"))
            .filter(
                F.try_divide("approx_visits", totals.select(column).scalar())
                >= min_share
            )
        )

    users, items = (
        find_frequent_ids(kind, column)
        for kind, column in _HEAVY_HITTER_COLUMNS.items()
    )
    return users.unionByName(items)
