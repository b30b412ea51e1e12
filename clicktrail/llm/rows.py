"""Row-level helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.sources.scratch import materialize

# Maximum Bloom filter size in 64-bit words, stored one per row.
BLOOM_FILTER_WORDS = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def join_decisions(docs: DataFrame, decisions_df: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, nesting the document's columns in the ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", F.struct("*").alias("row")).join(
        decisions_df, "doc_id", how
    )


def tie_breaker(row: Column) -> Column:
    """Hash all fields of the ``row`` struct except ``text``. Supports any field type."""
    metadata = row.withField("text", F.lit(""))
    # Maps cannot be hashed directly. JSON preserves field boundaries, and the cast preserves timestamp microseconds.
    return F.xxhash64(F.to_json(metadata), metadata.cast("string"))


def _bloom_filter_position(n_words: int) -> list[Column]:
    hash_expr = "xxhash64(bigint(doc_id))"
    return [
        F.expr(f"({hash_expr} >>> 6) % {n_words} AS word"),
        F.expr(f"1L << int({hash_expr} & 63) AS bit"),
    ]


def split_by_ids(
    docs: DataFrame, ids_df: DataFrame, n_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``ids_df`` and rows whose id definitely is not.

    Uses a broadcast Bloom filter of at most ``n_words`` rows. False positives grow with the number of ids, so the
    candidates still need an exact join, but only their texts are shuffled for it.
    """
    bloom_df = materialize(
        ids_df.select(*_bloom_filter_position(n_words))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    probe_df = docs.select(*_bloom_filter_position(n_words), F.struct("*").alias("row"))
    bloom_df, is_bit_set = F.broadcast(bloom_df.toDF("marked", "bits")), F.expr(
        "word = marked AND (bit & bits) != 0"
    )
    candidates_df, unmatched_df = (
        probe_df.join(bloom_df, is_bit_set, how).select("row.*")
        for how in ("left_semi", "left_anti")
    )
    return candidates_df, unmatched_df


def bounded_sample(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest 64-bit ``hash_col``, in ascending order. Scans ``df`` twice.

    Rows are prefiltered by hash before sorting, so the tasks emit only about twice the limit in total.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(hash_col <= (fraction - 0.5) * 2.0**64).orderBy(hash_col).limit(limit)
    )
