"""Use a few q-grams of each item to select the candidate regions of a text for full q-gram counting.

In a large benchmark, a q-gram of ordinary prose occurs in dozens of items. Each item is therefore split into *blocks*,
non-overlapping q-grams, and only these are looked up at every position. A match with fewer edits than blocks leaves a
block intact, its *anchor*. Moreover, if any *window* of three blocks in the match has at most three edits, then so does
a window with an anchor. To find it, slide a window without an anchor towards a side that has fewer edits than blocks,
until the added blocks first outnumber their edits.

A hit whose context needs more than three edits in all three of its windows can thus be dropped without losing a match.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clicktrail.llm.texts import sizes_to_offsets, concat_ranges, slice_by_size

WINDOW_BLOCKS = 3
WINDOW_EDITS = 3

# Maximum number of context characters compared per hit. They form a row, with one bit each in a 64-bit word.
_ROW_BITS = 57
# A row has one word (bit plane) per low-order character bit. Ignoring the higher bits only adds false positives.
_N_BIT_PLANES = 4
# Rows per batch, sized to fit in the CPU cache.
_ROW_BATCH_SIZE = 4096
_MAX_TABLE_BITS = 21


class GramTable:
    """A lookup table of q-gram ``offsets``, keyed by their ``slots`` in the range ``[0, n_slots)``."""

    def __init__(self, offsets: np.ndarray, slots: np.ndarray, n_slots: int):
        self.offsets = offsets[np.argsort(slots)].astype(np.int32)
        self._starts = sizes_to_offsets(np.bincount(slots, minlength=n_slots)).astype(
            np.int32
        )
        self._used = np.diff(self._starts) > 0

    def find(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the occupied ``slots``, and the start and size of each one's range in ``offsets``."""
        found = np.flatnonzero(self._used.take(slots))
        slot_starts = self._starts.take(slots[found])
        return found, slot_starts, self._starts.take(slots[found] + 1) - slot_starts


class HashedGrams(GramTable):
    """A q-gram table that is looked up by 32-bit hash alone."""

    def __init__(self, offsets: np.ndarray, hashes: np.ndarray):
        self._unused_bits = 32 - min(_MAX_TABLE_BITS, len(offsets).bit_length() + 6)
        super().__init__(
            offsets, hashes[offsets] >> self._unused_bits, 1 << 32 - self._unused_bits
        )

    def find(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return super().find(slots >> self._unused_bits)


def always_anchored(budgets: np.ndarray, q: int) -> np.ndarray:
    """Return, per length, whether every match at least that long has an anchored window for any block alignment."""
    n_blocks = (np.arange(len(budgets)) - q + 1) // q
    is_anchored = (budgets < n_blocks) & (
        budgets < n_blocks // WINDOW_BLOCKS * (WINDOW_EDITS + 1)
    )
    fits_in_row = (2 * WINDOW_BLOCKS - 1) * q + 2 * WINDOW_EDITS <= _ROW_BITS
    return np.logical_and.accumulate(is_anchored[::-1])[::-1] & fits_in_row


def _rarest_blocks(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, q: int
) -> np.ndarray:
    """Return the offsets of all blocks, using whichever of each item's q alignments has the rarest blocks."""
    _, inverse, counts = np.unique(
        hashes[concat_ranges(starts, sizes - q + 1)],
        return_inverse=True,
        return_counts=True,
    )
    alignments = (
        np.repeat(np.arange(len(sizes)) * q, sizes - q + 1)
        + concat_ranges(np.zeros_like(sizes), sizes - q + 1) % q
    )
    shifts = (
        np.bincount(alignments, counts[inverse], len(sizes) * q)
        .reshape(-1, q)
        .argmin(axis=1)
    )
    n_blocks = (sizes - shifts) // q
    return np.repeat(starts + shifts, n_blocks) + q * concat_ranges(
        np.zeros_like(sizes), n_blocks
    )


def _bit_planes(chars: np.ndarray, positions: np.ndarray, lookback: int) -> np.ndarray:
    """Return one word per bit plane and position, covering the characters from ``position - lookback`` onwards."""
    padded = np.pad(chars.astype(np.uint8), (lookback, 64))
    packed = np.stack(
        [
            np.packbits(padded & (1 << plane), bitorder="little")
            for plane in range(_N_BIT_PLANES)
        ]
    )
    words = sliding_window_view(packed, 8, axis=1).copy().view("<u8")[:, :, 0]
    return words.take(positions >> 3, axis=1) >> (positions & 7).astype(np.uint64)


class AnchorIndex:
    """A block index of the items given by ``starts`` and ``sizes`` in ``chars``, with q-gram hashes ``hashes``."""

    def __init__(
        self,
        chars: np.ndarray,
        hashes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        q: int,
    ):
        self._window = min(WINDOW_BLOCKS * q, _ROW_BITS)
        self._lead = (WINDOW_BLOCKS - 1) * q
        self._window_starts = q * np.arange(WINDOW_BLOCKS, dtype=np.uint64)[:, None]
        self._blocks = HashedGrams(_rarest_blocks(hashes, starts, sizes, q), hashes)
        self._surroundings = _bit_planes(chars, self._blocks.offsets, self._lead)

    def hits(
        self, chars: np.ndarray, hashes: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text positions and block offsets of candidate anchors, checking ``batch_size`` hits at a time."""
        positions, slot_starts, n_hits = self._blocks.find(hashes)
        contexts = _bit_planes(chars, positions, self._lead + WINDOW_EDITS)
        for batch in slice_by_size(n_hits, batch_size):
            position_idx = np.repeat(np.arange(batch.start, batch.stop), n_hits[batch])
            blocks = concat_ranges(slot_starts[batch], n_hits[batch])
            candidates = []
            for start in range(0, len(blocks), _ROW_BATCH_SIZE):
                row_batch = slice(start, start + _ROW_BATCH_SIZE)
                mismatches = self._differences(
                    contexts.take(position_idx[row_batch], axis=1), blocks[row_batch]
                )
                candidates.append(
                    start + np.flatnonzero(self._keeps_enough_pairs(mismatches))
                )
            candidates = np.concatenate(candidates)
            anchors = candidates[
                self._can_be_crossed(
                    self._differences(
                        contexts[:, position_idx[candidates]], blocks[candidates]
                    )
                )
            ]
            yield positions[position_idx[anchors]], self._blocks.offsets[
                blocks[anchors]
            ]

    def _differences(self, text_planes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Return, for each diagonal near a hit, a bitmask of the item characters that differ from the text."""
        item_planes = self._surroundings.take(blocks, axis=1)
        mismatches = np.empty((2 * WINDOW_EDITS + 1, len(blocks)), np.uint64)
        diff_planes = np.empty_like(item_planes)
        for shift, diagonal in enumerate(mismatches):
            np.bitwise_xor(
                np.right_shift(text_planes, shift, out=diff_planes),
                item_planes,
                out=diff_planes,
            )
            np.bitwise_or.reduce(diff_planes, out=diagonal)
        return mismatches

    def _keeps_enough_pairs(self, mismatches: np.ndarray) -> np.ndarray:
        """Check whether any window satisfies the q-gram lemma for bigrams, where each edit breaks at most two."""
        broken = (
            np.bitwise_and.reduce(mismatches | (mismatches >> 1)) >> self._window_starts
        )
        return (
            np.bitwise_count(broken & np.uint64((1 << self._window - 1) - 1)).min(
                axis=0
            )
            <= 2 * WINDOW_EDITS
        )

    def _can_be_crossed(self, mismatches: np.ndarray) -> np.ndarray:
        """Check whether the longest matching runs on any diagonals cover a window, with one edit between runs."""
        is_covered = np.zeros(mismatches.shape[1], bool)
        for start in self._window_starts:
            position = start
            for _ in range(WINDOW_EDITS + 1):
                remaining = mismatches >> position
                position = position + np.bitwise_count(
                    np.bitwise_or.reduce(remaining ^ (remaining - 1))
                )
            is_covered |= position > start + self._window
        return is_covered
