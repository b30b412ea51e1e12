"""Per-group ranking operators that stay distributed when group sizes are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.sources.scratch import materialize

# Below this threshold, Spark pushes a rank limit down to each input partition before the shuffle.
_RANK_PUSHDOWN_LIMIT = 1000

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in ``rank_col``.

    Each input partition shuffles at most ``k`` rows per group, regardless of group size.
    """
    if k < 1:
        raise ValueError(f"a list length must be at least 1, not {k}")
    if k >= _RANK_PUSHDOWN_LIMIT:
        ranked = rank_within(df, keys, order, rank_col).filter(F.col(rank_col) <= k)
        return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
    numbered = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.filter(F.col(rank_col) <= k)


def rank_within(
    df: DataFrame, keys: Sequence[str], order: SortOrder, rank_col: str = "rank"
) -> DataFrame:
    """Assign 1-based row numbers within each group, or globally if ``keys`` is empty.

    A window function would sort each group in a single task. Instead, the table is range-partitioned evenly, and a
    row's rank is its position within its group and partition plus the group's row count in preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    indexed = materialize(
        partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("_rows")
    offsets = (
        indexed.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(*keys, "_range", (preceding_rows + 1 - F.col("_first")).alias("_shift"))
    )
    join_condition = [
        F.col(f"placed.{key}").eqNullSafe(F.col(f"shifts.{key}"))
        for key in (*keys, "_range")
    ]
    return (
        indexed.alias("placed")
        .join(offsets.alias("shifts"), join_condition)
        .select("placed.*", (F.col("_place") + F.col("_shift")).alias(rank_col))
        .drop("_range", "_place")
    )


def ordered_list(value: Column | str, *order: Column | str) -> Column:
    """Collect a group's values into an array in ascending ``order``. Use only for groups of bounded size."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(*order, value.alias("_value"))))[
        "_value"
    ]
