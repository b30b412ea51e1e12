"""Helpers for balancing work across tasks in cases that adaptive query execution (AQE) does not handle."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from clicktrail.session import apply_defaults

# Number of narrow rows that a single task can group and sort in memory.
_ROWS_PER_TASK = 2_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(
    df: DataFrame, *keys: Column | str, n_rows: int = 0
) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before a step that multiplies the row count.

    AQE sizes a stage by its input, so it would give a fan-out step too few tasks. Pass the estimated output row count
    as ``n_rows`` to increase the number of partitions if needed.
    """
    return df.repartition(
        max(
            get_shuffle_partitions(df.sparkSession), math.ceil(n_rows / _ROWS_PER_TASK)
        ),
        *keys,
    )


def prepare_skew_join_lookup(df: DataFrame) -> DataFrame:
    """Rebalance a lookup table that was just computed per key, so Spark can optimize a skewed join against it.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side already partitioned by the join
    key would skip its shuffle, leaving all rows for a hot key in one task. Tables read from storage do not need this.
    """
    apply_defaults(df.sparkSession)
    return df.hint("rebalance")


def drop_local_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` within each Arrow batch, keeping the first row, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so it would shuffle every copy of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)
