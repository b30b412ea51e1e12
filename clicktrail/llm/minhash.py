"""Word shingling, MinHash signatures and similarity checks for the documents within a single task."""

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktrail.llm.texts import Words, mix, sizes_to_offsets, run_starts

# Batch sizes that limit the memory used by each step's temporary arrays.
_SHINGLE_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 8192
_BIT_BATCH_SIZE = 8192


@dataclass(frozen=True)
class MinHashRule:
    """Matches texts whose Jaccard similarity over shingles of ``shingle_words`` words is at least ``threshold``.

    Candidate pairs collide in at least one of ``bands`` LSH bands. Their signatures are then compared ``step`` values
    at a time, and a pair is pruned once its posterior probability of reaching the threshold falls below ``tolerance``
    (BayesLSH; Satuluri and Parthasarathy, 2012). With the defaults, the false negative rate is below one in 100,000 at
    the threshold, and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5
    step: int = 32
    tolerance: float = 1e-6
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows_per_band

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each lowercased text.

        A text with at least one word but fewer than ``shingle_words`` counts as one shingle.
        """
        words = Words.of(pc.utf8_lower(texts))
        hashes = words.window_hashes(self.shingle_words)
        sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        sorted_shingles = (
            np.sort(hashes[start : start + n])
            for start, n in zip(sizes_to_offsets(words.counts), sizes)
        )
        return [shingles[run_starts(shingles)] for shingles in sorted_shingles]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, one row per shingle set."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.n_hashes, dtype=np.uint32
            )
            | 1
        )
        signatures = np.full(
            (len(sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                permuted = np.multiply.outer(
                    multipliers, odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute LSH bucket keys, one row per signature."""
        rows = signatures.reshape(-1, self.rows_per_band, self.bands).swapaxes(0, 1)
        return functools.reduce(
            mix, rows, np.arange(self.bands, dtype=np.uint64) << 32
        ).view(np.int64)

    def chance_of_link(self, matches: int, n_compared: int) -> float:
        """Return the posterior probability that a pair's similarity reaches the threshold.

        Assumes a uniform prior, given that ``matches`` of ``n_compared`` signature values are equal.
        """
        n, t = n_compared + 1, self.threshold
        return sum(
            math.comb(n, k) * t**k * (1 - t) ** (n - k) for k in range(matches + 1)
        )

    @functools.cached_property
    def hurdles(self) -> list[tuple[slice, int]]:
        """The pruning stages, each a signature slice and the minimum cumulative match count required after it."""
        boundaries = [*range(0, self.n_hashes, self.step), self.n_hashes]
        return [
            (
                slice(start, end),
                sum(
                    self.chance_of_link(matches, end) < self.tolerance
                    for matches in range(end)
                ),
            )
            for start, end in itertools.pairwise(boundaries)
        ]

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` of row indices that pass every pruning stage."""
        filtered_batches = [pairs[:0]]
        for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            candidates = pairs[start : start + _PAIR_BATCH_SIZE]
            matches = 0
            for segment, min_matches in self.hurdles:
                matches += (
                    signatures[candidates[:, 0], segment]
                    == signatures[candidates[:, 1], segment]
                ).sum(axis=1)
                candidates = candidates[matches >= min_matches]
                matches = matches[matches >= min_matches]
            filtered_batches.append(candidates)
        return np.concatenate(filtered_batches)


def exact_jaccard(sets: pa.ListArray, pairs: np.ndarray) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity, using bitsets over the shingles that occur in multiple sets."""
    if not len(pairs):
        return np.empty(0)
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    columns = (np.cumsum(is_shared) - 1)[codes][is_shared[codes]]
    set_indices = pc.list_parent_indices(sets).to_numpy()[is_shared[codes]]

    overlap = np.zeros(len(pairs), np.int64)
    n_columns = int(is_shared.sum())
    for col_start in range(0, n_columns, _BIT_BATCH_SIZE):
        width = min(_BIT_BATCH_SIZE, 64 * math.ceil((n_columns - col_start) / 64))
        in_batch = (columns >= col_start) & (columns < col_start + width)
        membership = np.zeros((len(sets), width), bool)
        membership[set_indices[in_batch], columns[in_batch] - col_start] = True
        bits = np.packbits(membership, axis=1).view(np.uint64)
        for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            overlap[batch] += np.bitwise_count(
                bits[pairs[batch, 0]] & bits[pairs[batch, 1]]
            ).sum(axis=1, dtype=np.int64)
    return overlap / (
        pc.list_value_length(sets).to_numpy()[pairs].sum(axis=1) - overlap
    )
