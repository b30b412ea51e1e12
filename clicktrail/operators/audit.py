"""Data quality metrics for the raw inputs, including counts of the rows removed by cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.times import DAY, to_epoch_seconds
from clicktrail.operators.sessions import (
    VISIT,
    clean_visits,
    filter_complete_visits,
    is_complete_visit,
    summarize_sessions,
)


def _sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def _count_unmatched(visits: DataFrame, dimension: DataFrame, join_key: str) -> Column:
    return (
        visits.groupBy(join_key)
        .count()
        .join(dimension, join_key, "left_anti")
        .agg(_sum_or_zero("count"))
        .scalar()
    )


def _count_duplicates(df: DataFrame, *keys: str) -> Column:
    return df.groupBy(*keys).count().agg(_sum_or_zero(F.col("count") - 1)).scalar()


def audit_inputs(
    visits: DataFrame, items: DataFrame, users: DataFrame, late_after: int = DAY
) -> DataFrame:
    """Return data quality metrics for the raw tables, one row per ``measure`` with its count ``n``.

    ``incomplete``, ``repeat_in_session``, ``single_visit`` and ``clean`` sum to ``visits``. If the log has
    no ``received_at`` column, no visits are counted as ``late``.
    """
    complete_visits = filter_complete_visits(visits)
    arrival_ts = (
        to_epoch_seconds("received_at")
        if "received_at" in visits.columns
        else F.col("unix_ts")
    )
    is_late = arrival_ts - F.col("unix_ts") > late_after
    row_counts = F.struct(
        F.count("*").alias("logged"),
        F.count_if(is_complete_visit()).alias("complete"),
        F.count_if(is_complete_visit() & is_late).alias("late"),
    )
    counts = (
        summarize_sessions(clean_visits(visits, min_items=1))
        .agg(
            _sum_or_zero("n_visits").alias("first"),
            F.count_if(F.col("n_visits") == 1).alias("single"),
        )
        .withColumn("rows", visits.agg(row_counts).scalar())
    )
    measures = {
        "visits": F.col("rows.logged"),
        "incomplete": F.col("rows.logged") - F.col("rows.complete"),
        "repeat_in_session": F.col("rows.complete") - F.col("first"),
        "single_visit": F.col("single"),
        "clean": F.col("first") - F.col("single"),
        "resent": _count_duplicates(complete_visits, *VISIT),
        "late": F.col("rows.late"),
        "unlisted_item": _count_unmatched(complete_visits, items, "item_id"),
        "unlisted_user": _count_unmatched(complete_visits, users, "user_id"),
        "repeated_performers": _count_duplicates(items, "item_id"),
        "repeated_viewers": _count_duplicates(users, "user_id"),
    }
    return counts.withColumns(measures).unpivot([], list(measures), "measure", "n")
