"""Vectorized Arrow implementations of the per-character and per-bucket steps of line deduplication.

Spark still partitions, buckets and joins the lines. Only the work inside a task moves to NumPy, which needs a
fraction of the CPU time of the built-in functions.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.line_dedup import BITMAP_COLUMNS, LineSimilarity
from clicktrail.llm.texts import (
    as_lists,
    as_structs,
    code_points,
    mix,
    sizes_to_offsets,
    map_texts,
    run_starts,
)
from clicktrail.partitioning import repartition_for_fanout

# Small enough for a slice's arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 17
_HASH_MULTIPLIERS = {32: np.uint32(0x9E3779B1), 64: np.uint64(0x9E3779B97F4A7C15)}


def _filter_shared_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        entries = pa.Table.from_batches(batches)
        sorted_buckets = np.sort(entries["bucket"])
        shared_buckets = pa.array(
            sorted_buckets[1:][sorted_buckets[1:] == sorted_buckets[:-1]]
        )
        yield from entries.filter(
            pc.is_in(entries["bucket"], shared_buckets)
        ).to_batches()


class ArrowLineSimilarity(LineSimilarity):
    """Arrow implementation of ``LineSimilarity``, with the same similarity metric and LSH banding.

    It uses different hash functions, so the few pairs that LSH misses also differ.
    """

    def band_keys(self, lines: DataFrame) -> DataFrame:
        """Compute the LSH ``buckets`` for each ``line_id``, one per band."""
        buckets = map_texts(
            lines.sparkSession, self._keys_of, "array<long>", _SLICE_BYTES
        )
        return lines.withColumn("text", F.col("line")).select(
            "line_id", buckets.alias("buckets")
        )

    def in_company(self, entries: DataFrame) -> DataFrame:
        """Keep ``entries`` that share a bucket with another line. Each task buffers 16 bytes per partition row."""
        return repartition_for_fanout(entries, "bucket").mapInArrow(
            _filter_shared_buckets, entries.schema
        )

    def _measured(self, pairs: DataFrame) -> DataFrame:
        similarity = map_texts(
            pairs.sparkSession, self._similarities_of, "double", _SLICE_BYTES
        )
        return pairs.withColumn(
            "text", F.concat_ws("\n", "line_a", "line_b")
        ).withColumn("similarity", similarity)

    def _bitmaps(self, lines: DataFrame) -> DataFrame:
        fields = ", ".join(f"{name} long" for name in ("size", *BITMAP_COLUMNS))
        sketch = map_texts(
            lines.sparkSession, self._bitmaps_of, f"struct<{fields}>", _SLICE_BYTES
        )
        return (
            lines.withColumn("text", F.col("line"))
            .withColumn("outline", sketch)
            .select("line_id", "outline.*")
        )

    def _hashes(self, lines: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and each line's start and end offsets. Short lines are padded with newlines."""
        padding = "\n" * self.shingle_chars
        chars = code_points(padding.join([*lines.to_pylist(), ""])).astype(
            f"uint{bits}", copy=False
        )
        hashes = np.zeros(len(chars) - self.shingle_chars + 1, chars.dtype)
        for offset in range(self.shingle_chars):
            hashes += chars[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIERS[bits]
        hashes ^= hashes >> bits // 2

        lengths = pc.utf8_length(lines).to_numpy()
        starts = sizes_to_offsets(lengths + len(padding))[:-1]
        return hashes, np.column_stack(
            [starts, starts + np.maximum(lengths - self.shingle_chars + 1, 1)]
        )

    def _shingle_sets(self, lines: pa.Array) -> list[np.ndarray]:
        hashes, spans = self._hashes(lines, 64)
        sorted_shingles = (np.sort(hashes[start:end]) for start, end in spans.tolist())
        return [shingles[run_starts(shingles)] for shingles in sorted_shingles]

    def _keys_of(self, lines: pa.Array) -> pa.ListArray:
        hashes, spans = self._hashes(lines, 32)
        shape = (self.rows_per_band, self.bands)
        multipliers = (
            np.random.default_rng(0).integers(1 << 32, size=shape, dtype=np.uint32) | 1
        )
        minima = [
            np.minimum.reduceat(hashes * multiplier, spans.ravel())[::2]
            for multiplier in multipliers.flat
        ]
        keys = functools.reduce(
            mix,
            np.reshape(minima, (*shape, -1)),
            np.arange(self.bands, dtype="u8")[:, None] << 32,
        )
        return as_lists(keys.T.ravel().view(np.int64), np.full(len(lines), self.bands))

    def _similarities_of(self, line_pairs: pa.Array) -> pa.Array:
        sets = self._shingle_sets(pc.split_pattern(line_pairs, "\n").flatten())
        pairs = list(zip(sets[::2], sets[1::2]))
        overlap = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        )
        return pa.array(overlap / ([len(a) + len(b) for a, b in pairs] - overlap))

    def _bitmaps_of(self, lines: pa.Array) -> pa.StructArray:
        sets = self._shingle_sets(lines)
        sizes = np.array([len(shingles) for shingles in sets])
        hashes = np.concatenate(sets).view(np.int64)
        words = np.zeros(len(BITMAP_COLUMNS) * len(lines), np.int64)
        word_indices = (hashes >> 6) % len(BITMAP_COLUMNS) * len(lines) + np.repeat(
            np.arange(len(lines)), sizes
        )
        np.bitwise_xor.at(words, word_indices, 1 << (hashes & 63))
        return as_structs(
            size=sizes,
            **dict(zip(BITMAP_COLUMNS, words.reshape(len(BITMAP_COLUMNS), -1))),
        )
