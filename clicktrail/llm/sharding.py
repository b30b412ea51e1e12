"""Shuffle a corpus in two passes and split it into shards whose row counts differ by at most one.

The first pass uses a seeded hash to partition the records into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of the corpus.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.rows import tie_breaker, text_or_empty
from clicktrail.operators.ranking import rank_within
from clicktrail.partitioning import get_shuffle_partitions
from clicktrail.sources.scratch import materialize, release, materialize_and_release

# Bytes per permutation entry. A permutation is packed into one binary value, so a swap is only a short copy.
_ENTRY_BYTES = 3
_BUCKETS_PER_RANGE = 4096
_BUCKETS_PER_TASK = 4


def record_size() -> Column:
    """Return the record size in bytes: the UTF-8 text plus one separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def fisher_yates(n: Column, *seed: Column) -> Column:
    """Return a seeded random permutation of 0 to ``n - 1``, for ``n`` from 1 to 2 ** 24.

    Uses the inside-out variant: step ``i`` picks an index up to ``i``, moves its entry to the end and puts ``i`` there.
    """

    def swap(permutation: Column, i: Column) -> Column:
        position = (F.pmod(F.xxhash64(*seed, i), i + 1) * _ENTRY_BYTES + 1).cast("int")
        entry = F.unhex(F.lpad(F.hex(i), 2 * _ENTRY_BYTES, "0"))
        return F.concat(
            F.overlay(permutation, entry, position, _ENTRY_BYTES),
            F.substring(permutation, position, _ENTRY_BYTES),
        )

    def decode_entries(permutation: Column) -> Column:
        return F.transform(
            indices,
            lambda i: F.conv(
                F.hex(F.substring(permutation, i * _ENTRY_BYTES + 1, _ENTRY_BYTES)),
                16,
                10,
            ).cast("int"),
        )

    indices = F.sequence(F.lit(0), n - 1)
    return F.aggregate(indices, F.lit(b""), swap, decode_entries)


def _compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Compute each bucket's starting row offset with a two-level prefix sum, within and then across bucket ranges."""
    range_id = F.floor(F.col("bucket") / _BUCKETS_PER_RANGE)
    sizes_df = materialize(
        bucketed_df.groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .withColumn("range", range_id)
    )
    ranges_df = sizes_df.groupBy("range").agg(F.sum("n").alias("n"))
    ranges_df = ranges_df.select(
        "range",
        (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("range_start"),
    )
    local_offset = F.sum("n").over(
        Window.partitionBy("range").orderBy("bucket")
    ) - F.col("n")
    offsets_df = sizes_df.join(ranges_df, "range").select(
        "bucket", (F.col("range_start") + local_offset).alias("start")
    )
    return materialize_and_release(offsets_df, sizes_df)


def _rekey_duplicates(duplicates_df: DataFrame) -> DataFrame:
    """Make duplicate keys unique by hashing each ``key`` with the row's rank within that key."""
    # Identical rows are interchangeable, so a nondeterministic id can safely spread them across the ranges.
    sort_cols = {
        "tie": tie_breaker(F.col("row")),
        "serial": F.monotonically_increasing_id(),
    }
    duplicates_df = materialize(duplicates_df.withColumns(sort_cols))
    ranked_df = rank_within(duplicates_df, ["key"], list(sort_cols))
    release(duplicates_df)
    return ranked_df.select(F.xxhash64("key", "rank").alias("key"), "row")


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 4 << 20,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Assign each row of ``docs`` a 0-based ``shard`` and a ``slot``, its consecutive position in the shuffled shard.

    The result depends only on the rows and the settings, not on the input partitioning. The expected bucket size is
    at most ``bucket_bytes`` of text and ``bucket_rows`` rows.

    Nulls and empty texts are shuffled like any other value. Rows with the same ``doc_id`` and ``text`` each get a slot
    and are distributed like distinct rows, however many there are. Existing ``shard`` or ``slot`` columns are replaced.
    With fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")
    counts_df = materialize(
        docs.groupBy(key).agg(
            F.count("*").alias("n"), F.sum(record_size()).alias("size")
        )
    )
    n_keys, n_rows, n_bytes = (
        counts_df.agg(F.count("*"), F.sum("n"), F.sum("size")).fillna(0).first()
    )
    n_buckets = max(
        1, math.ceil(n_rows / bucket_rows), math.ceil(n_bytes / bucket_bytes)
    )

    keyed_df, keys_df = docs.select(key, F.struct("*").alias("row")), counts_df.filter(
        "n = 1"
    ).select("key")
    if n_keys < n_rows:
        unique_df, duplicates_df = (
            keyed_df.join(counts_df.filter("n > 1"), "key", how)
            for how in ("left_anti", "left_semi")
        )
        duplicates_df = _rekey_duplicates(duplicates_df)
        keyed_df, keys_df = unique_df.union(duplicates_df), keys_df.union(
            duplicates_df.select("key")
        )
    bucketed_df, keys_df = (
        df.withColumn("bucket", F.pmod("key", F.lit(n_buckets)))
        for df in (keyed_df, keys_df)
    )
    # Row order is nondeterministic, so sort by key to make task retries produce the same result.
    sorted_rows = F.array_sort(
        F.collect_list(F.struct("key", "row")),
        lambda a, b: F.when(a["key"] < b["key"], -1)
        .when(a["key"] > b["key"], 1)
        .otherwise(0),
    )
    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession), n_buckets // _BUCKETS_PER_TASK
    )
    grouped_df = (
        bucketed_df.repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .agg(sorted_rows["row"].alias("rows"))
    )
    permutation = fisher_yates(F.array_size("rows"), F.lit(seed), F.col("bucket"))
    shuffled_df = grouped_df.join(
        _compute_bucket_offsets(keys_df).hint("shuffle_hash"), "bucket"
    ).select(
        "start",
        F.posexplode(
            F.transform(permutation, lambda index: F.get("rows", index))
        ).alias("place", "row"),
    )

    shard_expr = f"((start + place) * {n_shards} DIV {max(n_rows, 1)})"
    slot_expr = (
        f"start + place - ({shard_expr} * {n_rows} + {n_shards - 1}) DIV {n_shards}"
    )
    row = (
        F.col("row")
        .withField("shard", F.expr(shard_expr).cast("int"))
        .withField("slot", F.expr(slot_expr))
    )
    return shuffled_df.select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to a new ``path``, partitioned by shard, and read it back.

    Each bucket is written by the task that shuffles it. Every file is sorted by slot.
    """
    sharded_df = shuffle_into_shards(docs, n_shards, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
