"""Pack documents into fixed-capacity training sequences with best-two-fit bin packing.

Best-two-fit (Friesen and Langston, 1991) depends only on the number of pieces of each length. It therefore runs on the
length histogram, whose size is bounded by the capacity, and produces packing patterns with repeat counts. Spark ranks
the pieces of each length and joins them to their placements, so the whole corpus is packed as one problem instance.
Token ids are not needed for packing: they are joined to the placed pieces at the end, with one shuffle and no sort.
"""

import bisect
import functools
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.texts import as_lists, as_structs, sizes_to_offsets, concat_ranges
from clicktrail.llm.tokenizing import map_tokens
from clicktrail.operators.ranking import ordered_list, rank_within
from clicktrail.sources.scratch import materialize, release
from clicktrail.sources.tables import literal_table

_PIECE_FIELDS = "piece int, start long, length long, ids_crc32 long"
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"
_MAX_BROADCAST_PLACEMENTS = 200_000


def _split_into_pieces(
    ids: pa.ListArray, capacity: int, end_id: int, with_ids: bool
) -> pa.ListArray:
    """Append ``end_id`` to each document and split it into pieces of at most ``capacity`` tokens."""
    sizes = np.diff(ids.offsets.to_numpy()).astype(np.int64)
    tokens = np.insert(ids.flatten().to_numpy(), np.cumsum(sizes), end_id).astype(
        "<u4", copy=False
    )
    n_pieces = sizes // capacity + 1
    piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    length = np.minimum(capacity, np.repeat(sizes + 1, n_pieces) - piece * capacity)
    bounds = sizes_to_offsets(length).tolist()
    checksums = np.array(
        [zlib.crc32(tokens[start:stop]) for start, stop in zip(bounds, bounds[1:])],
        np.int64,
    )
    fields = {
        "piece": piece.astype(np.int32),
        "start": piece * capacity,
        "length": length,
        "ids_crc32": checksums,
    }
    if with_ids:
        fields["ids"] = as_lists(tokens.astype(np.int32), length)
    return as_lists(as_structs(**fields), n_pieces)


def _fill_greedily(remaining: np.ndarray) -> Counter[int]:
    """Fill one sequence by repeatedly taking the longest piece that fits, and return its piece counts by length."""
    lengths = np.flatnonzero(remaining).tolist()
    free_space = len(remaining) - 1
    pattern = Counter()
    idx = len(lengths)
    while idx := bisect.bisect_right(lengths, free_space, hi=idx):
        idx -= 1
        length = lengths[idx]
        pattern[length] = min(int(remaining[length]), free_space // length)
        free_space -= length * pattern[length]
    return pattern


def _find_best_pair(
    remaining: np.ndarray, lower_bound: int, free_space: int
) -> tuple[int, int] | None:
    """Return the two unpacked lengths with the largest sum above ``lower_bound`` and within ``free_space``, if any.

    Ties are broken in favour of the most balanced pair.
    """
    lengths = np.flatnonzero(remaining[:free_space])
    smaller = lengths[2 * lengths <= free_space]
    larger = lengths[np.searchsorted(lengths, free_space - smaller, side="right") - 1]
    sums = np.where((larger > smaller) | (remaining[smaller] > 1), smaller + larger, 0)
    if sums.max(initial=0) <= lower_bound:
        return None
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return int(larger[best_idx]), int(smaller[best_idx])


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns, each as its piece counts by length and the number of sequences that use it.

    A sequence is filled greedily. If it holds several pieces, the smallest is then replaced by the two unpacked
    pieces that best fill the resulting free space, provided that this leaves less space unused.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern = _fill_greedily(remaining)
        free_space = capacity - sum(length * n for length, n in pattern.items())
        smallest = min(pattern)
        if free_space and pattern.total() > 1:
            unpacked = remaining.copy()
            unpacked[list(pattern)] -= list(pattern.values())
            if pair := _find_best_pair(unpacked, smallest, free_space + smallest):
                pattern = pattern - Counter([smallest]) + Counter(pair)
        repeats = min(int(remaining[length]) // n for length, n in pattern.items())
        remaining[list(pattern)] -= [repeats * n for n in pattern.values()]
        yield pattern, repeats


def _places(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield ``_PLACEMENT_SCHEMA`` rows that map consecutive rank ranges of each length to sequences and offsets."""
    n_placed, sequence_id = Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            yield length, n_placed[length] + 1, n_placed[
                length
            ] + 1 + n * repeats, n, sequence_id, offset
            n_placed[length] += n * repeats
            offset += n * length
        sequence_id += repeats


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``capacity`` tokens.

    Each document is encoded with the ``tokenizer`` file and terminated with ``end_id``. Only documents that exceed the
    capacity are split, into full pieces and a remainder. The columns are ``doc_id``, ``piece`` (zero-based), ``start``
    (token offset in the document), ``length``, ``ids_crc32`` (of the token ids as little-endian 32-bit integers),
    ``sequence_id`` (zero-based), ``offset`` (contiguous from 0) and, if ``with_ids`` is set, ``ids``.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and rows with a null
    id. Pieces of equal length are placed in ``doc_id`` order. Other columns are ignored, and empty input gives empty
    output.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    spark = docs.sparkSession
    split_fn = functools.partial(
        _split_into_pieces, capacity=capacity, end_id=end_id, with_ids=with_ids
    )
    fields = _PIECE_FIELDS + (", ids array<int>" if with_ids else "")
    pieces_col = map_tokens(spark, tokenizer, split_fn, f"array<struct<{fields}>>")
    # ``doc_id`` may be duplicated or null, so each piece needs a surrogate key to join its token ids back.
    pieces = materialize(
        docs.select("doc_id", F.inline(pieces_col)).withColumn(
            "key", F.monotonically_increasing_id()
        )
    )

    rows = list(_places(dict(pieces.groupBy("length").count().collect()), capacity))
    placements = literal_table(spark, rows, _PLACEMENT_SCHEMA)
    ranked = rank_within(
        pieces.drop("ids"), ["length"], ["doc_id", "piece", "ids_crc32"]
    )
    placed = (
        ranked.join(
            (
                F.broadcast(placements)
                if len(rows) <= _MAX_BROADCAST_PLACEMENTS
                else placements
            ),
            "length",
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
            "key",
        )
    )
    if with_ids:
        return (
            placed.hint("shuffle_hash")
            .join(pieces.select("key", "ids"), "key")
            .drop("key")
        )
    release(pieces)
    return placed.drop("key")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces with ``ids`` into one row per sequence, with its ``ids``, ``doc_ids`` and ``lengths``.

    A null ``doc_id`` is preserved in ``doc_ids``. Other columns are ignored, and empty input gives empty output.
    """
    return pieces.groupBy("sequence_id").agg(
        F.flatten(ordered_list("ids", "offset")).alias("ids"),
        ordered_list("doc_id", "offset").alias("doc_ids"),
        ordered_list("length", "offset").alias("lengths"),
    )
