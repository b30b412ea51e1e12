"""Helpers for work partitioned into *blocks* of bounded size, each receiving one copy of the data it needs.

The copies are sent as serialized Parquet payloads (*parcels*), since columnar data compresses far better than
shuffle rows.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Name suffix that marks a delta-encoded column in a serialized table.
_DELTA_SUFFIX = ":gaps"


def min_block_count(
    demand: Sequence[tuple[int, int]], capacity: float, min_blocks: int
) -> int:
    """Return the smallest block count, at least ``min_blocks``, whose expected block size fits ``capacity``.

    ``demand`` holds pairs of a consumer count and the data volume needed by that many consumers. Consumers are
    hash-partitioned across the blocks.
    """
    consumers, volumes = np.array(demand, np.float64).reshape(-1, 2).T
    return next(
        n
        for n in itertools.count(min_blocks)
        if volumes @ (1 - (1 - 1 / n) ** consumers) <= capacity
    )


def serialize_table(
    table: pa.Table, dictionary_cols: Sequence[str] = (), rising: Sequence[str] = ()
) -> bytes:
    """Serialize a table to Parquet, with dictionary encoding for ``dictionary_cols`` and byte stream split for ints.

    ``rising`` names mostly increasing columns. Integer ones without nulls are delta-encoded to save space.
    """
    for name in rising:
        if pa.types.is_integer(table[name].type) and not table[name].null_count:
            values = table[name].to_numpy()
            deltas = np.ediff1d(values, to_begin=values[:1])
            table = table.set_column(
                table.column_names.index(name), name + _DELTA_SUFFIX, [deltas]
            )
    sink = pa.BufferOutputStream()
    int_cols = [field.name for field in table.schema if pa.types.is_integer(field.type)]
    encodings = {
        "use_dictionary": list(dictionary_cols),
        "use_byte_stream_split": int_cols,
    }
    pq.write_table(table, sink, compression="zstd", write_statistics=False, **encodings)
    return sink.getvalue().to_pybytes()


def unpacked(parcel: pa.BinaryScalar) -> pa.Table:
    """Deserialize a Parquet payload into a table, decoding any delta-encoded columns."""
    table = pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)
    for index, name in enumerate(table.column_names):
        if name.endswith(_DELTA_SUFFIX):
            table = table.set_column(
                index, name.removesuffix(_DELTA_SUFFIX), pc.cumulative_sum(table[name])
            )
    return table


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def dense_rank_ids(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the zero-based dense rank of each id, in ascending id order."""
    return pc.index_in(ids, pc.unique(ids).sort()).to_numpy()


def slice_groups_by_cost(
    groups: np.ndarray, costs: np.ndarray, budget: int
) -> Iterator[slice]:
    """Batch sorted ``groups`` into slices whose ``costs`` total roughly ``budget``, without splitting a group."""
    starts = run_starts(groups)
    boundaries = starts[run_starts((costs.cumsum() - costs)[starts] // budget)]
    return itertools.starmap(slice, itertools.pairwise([*boundaries, len(groups)]))


def best(groups: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` keys per group, breaking ties by lowest index.

    ``groups`` must be sorted and ``keys`` must be non-negative.
    """
    # Pack each group id and float32 key into one 64-bit word, so a fast sort can prune most candidates.
    packed = (groups << 32) - keys.astype(np.float32).view(np.int32)
    starts = run_starts(groups)
    lengths = np.diff(starts, append=len(groups))
    indices = np.flatnonzero(
        packed
        <= np.repeat(np.sort(packed)[starts + np.minimum(lengths, k) - 1], lengths)
    )
    indices = indices[np.lexsort((-keys[indices], groups[indices]))]
    starts = run_starts(groups[indices])
    return indices[
        concat_ranges(starts, np.minimum(np.diff(starts, append=len(indices)), k))
    ]
