"""Arrow UDF support for text columns, and shared vectorized array helpers."""

import functools
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.rows import text_or_empty
from clicktrail.session import apply_defaults, expose_package_to_workers

# Process texts in slices of roughly this size to bound Python worker memory.
SLICE_BYTES = 1 << 20

# Keep batches small: each has several off-heap copies, in Arrow, the socket buffer and the Python worker.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute`` to the ``text`` column as an Arrow UDF. Nulls are passed as empty strings."""
    expose_package_to_workers(apply_defaults(spark, _SMALL_BATCH_CONF))

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_size(
                pc.binary_length(texts).to_numpy() + 1, slice_bytes
            ):
                yield compute(texts[batch_slice].cast(pa.string()))
        # Workers are reused across tasks and would otherwise retain freed pages while idle.
        pa.default_memory_pool().release_unused()

    return apply(text_or_empty())


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose ``sizes`` sum to at most ``limit``, excluding each slice's last element."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(sizes)])
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def as_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the given ``sizes``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Zip equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Update each 64-bit sequence hash with the corresponding element of ``more``."""
    mixed = (hashes ^ more) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@functools.cache
def character_table(classify: Callable[[str], int]) -> np.ndarray:
    """Build a lookup table of ``classify`` results for all Unicode characters, indexed by code point."""
    return np.fromiter(map(classify, map(chr, range(sys.maxunicode + 1))), np.uint32)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order. Words are split on ASCII whitespace."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words.

        ``codes`` holds each word's vocabulary index, ``owners`` its text index, and ``counts`` the word count per text.
        """
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_nonempty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def words_left(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.owners] - np.arange(len(self.codes))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )[self.codes]
        padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
        n_remaining = self.words_left()
        hashes = np.zeros_like(word_hashes)
        for offset in range(width):
            hashes = mix(
                hashes, padded[offset : offset + len(hashes)] * (n_remaining > offset)
            )
        return hashes
