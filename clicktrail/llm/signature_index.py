"""MinHash signatures encoded as *tokens*, one per (coordinate, value), and a task-local inverted index join on them.

Two sets match in a coordinate with probability equal to their Jaccard similarity, so similar documents collide in most
of their posting lists. Collision counting follows Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008): short lists are merged, and long lists are probed with binary search.
"""

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktrail.llm.texts import Words, mix, sizes_to_offsets, concat_ranges, run_starts

_SHINGLE_BATCH_SIZE = 2048
_POSTING_LIST_BATCH_SIZE = 16


@dataclass(frozen=True)
class NearCopyRule:
    """Near-duplicate rule: a Jaccard similarity of at least ``percent`` percent on shingles of ``shingle_words`` words.

    Only pairs whose signatures match in at least ``min_matches`` of the ``n_coordinates`` are compared. That threshold
    limits the false negative probability to ``miss_chance`` for a pair exactly at ``percent``.
    """

    percent: int = 80
    shingle_words: int = 5
    n_coordinates: int = 128
    miss_chance: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.min_matches < 1
        ):
            raise ValueError(f"no number of collisions can tell the links of {self}")

    @functools.cached_property
    def min_matches(self) -> int:
        """The match threshold: the ``miss_chance`` quantile of the binomial distribution of collisions."""
        n, p = self.n_coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in itertools.accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing."""
        words = Words.of(pc.ascii_lower(texts))
        hashes_per_text = np.split(
            words.window_hashes(self.shingle_words), np.cumsum(words.counts)[:-1]
        )
        sorted_hashes = (
            np.sort(hashes[: max(len(hashes) - self.shingle_words + 1, 1)])
            for hashes in hashes_per_text
        )
        return [hashes[run_starts(hashes)] for hashes in sorted_hashes]

    def tokens(self, shingles: np.ndarray) -> np.ndarray:
        """Compute MinHash tokens by hashing each coordinate with its minimum shingle. An empty set has no tokens.

        Tokens use all 64 bits of that shingle, so unrelated documents do not collide even in a very large corpus.
        """
        if not len(shingles):
            return np.empty(0, np.int64)
        batches = (
            shingles[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE)
        )
        batch_minima = np.column_stack(
            [batch[self._first_places(batch)] for batch in batches]
        )
        coordinates = np.arange(self.n_coordinates, dtype=np.uint64)
        return mix(
            batch_minima[coordinates, self._first_places(batch_minima)], coordinates
        ).view(np.int64)

    @functools.cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(self.n_coordinates, 1), dtype=np.uint32
            )
            | 1
        )

    def _first_places(self, shingles: np.ndarray) -> np.ndarray:
        return (self._multipliers * (shingles.astype(np.uint32) | 1)).argmin(axis=1)


class PostingLists:
    """Inverted index from each signature token to the sorted indices of the rows that contain it."""

    def __init__(self, signatures: np.ndarray):
        self._n_rows = len(signatures)
        # Encode each entry as its list's base offset plus its row index, so one sorted array holds all lists.
        self._bases = (
            np.unique(signatures, return_inverse=True)[1].reshape(signatures.shape)
            * self._n_rows
        )
        self._entries = np.sort(
            self._bases + np.arange(self._n_rows)[:, None], axis=None
        )

    def colliding(
        self, row: int, candidate_mask: np.ndarray, min_matches: int
    ) -> np.ndarray:
        """Return the earlier rows in ``candidate_mask`` that share at least ``min_matches`` posting lists with ``row``.

        A match cannot appear only in the ``min_matches - 1`` longest lists, so just the other lists are merged (prefix
        filtering). The long lists are probed with binary search until every candidate is accepted or pruned.
        """
        bases = self._bases[row]
        starts, ends = self._entries.searchsorted([bases, bases + len(candidate_mask)])
        short_lists, long_lists = np.split(
            np.argsort(ends - starts), [len(bases) - min_matches + 1]
        )
        merged_rows = (
            self._entries[
                concat_ranges(starts[short_lists], (ends - starts)[short_lists])
            ]
            % self._n_rows
        )
        match_counts = (
            np.bincount(merged_rows, minlength=len(candidate_mask)) * candidate_mask
        )

        for offset in range(0, len(long_lists), _POSTING_LIST_BATCH_SIZE):
            pending = np.flatnonzero(
                (match_counts < min_matches)
                & (match_counts + len(long_lists) - offset >= min_matches)
            )
            if not len(pending):
                break
            probe_keys = (
                bases[long_lists[offset : offset + _POSTING_LIST_BATCH_SIZE], None]
                + pending
            )
            match_counts[pending] += (
                self._entries[self._entries.searchsorted(probe_keys)] == probe_keys
            ).sum(axis=0)
        return np.flatnonzero(match_counts >= min_matches)


class ShingleSets:
    """Full shingle sets for exact Jaccard verification. Every set must be non-empty."""

    def __init__(self, sets: pa.ListArray):
        encoded = sets.flatten().dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        self._starts = sizes_to_offsets(self._sizes)

    def linked(self, row: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to ``row`` is at least ``percent`` percent."""
        row_codes = self._codes[self._starts[row] : self._starts[row + 1]]
        sizes = self._sizes[candidates]
        self._marks[row_codes] = True
        is_shared = self._marks[
            self._codes[concat_ranges(self._starts[candidates], sizes)]
        ]
        self._marks[row_codes] = False
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * intersection_sizes
            >= percent * (len(row_codes) + sizes - intersection_sizes)
        ]


def find_tile_components(rule: NearCopyRule, tile: pa.Table) -> pa.Table:
    """Run a set similarity join between two cells, or a self-join within one cell.

    Each row has a ``cell``, a ``signature``, its ``shingles`` and the ``root`` of its current component. The result has
    an edge from each root to the lower root that verified matches connect it to. Rows already in the same component
    are not compared, so each row in a near-duplicate cluster needs only one verification.
    """
    tile = tile.sort_by("cell").combine_chunks()
    cells = tile["cell"].to_numpy()
    initial_roots = tile["root"].to_numpy()
    posting_lists = PostingLists(
        tile["signature"].chunk(0).flatten().to_numpy().reshape(len(tile), -1)
    )
    shingle_sets = ShingleSets(tile["shingles"].chunk(0))
    roots = initial_roots.copy()

    def verify_and_merge(row: int, candidate_rows: np.ndarray) -> None:
        if len(candidate_rows):
            matched_roots = roots[
                np.append(shingle_sets.linked(row, candidate_rows, rule.percent), row)
            ]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()

    first_cell_size = np.count_nonzero(cells == cells[0])
    for row in range(1 if first_cell_size == len(tile) else first_cell_size, len(tile)):
        candidates = posting_lists.colliding(
            row, roots[: min(row, first_cell_size)] != roots[row], rule.min_matches
        )
        representative_indices = np.unique(roots[candidates], return_index=True)[1]
        verify_and_merge(row, candidates[representative_indices])
        remaining = np.delete(candidates, representative_indices)
        verify_and_merge(row, remaining[roots[remaining] != roots[row]])
    changed_roots, indices = np.unique(
        initial_roots[roots != initial_roots], return_index=True
    )
    return pa.table(
        {"node": changed_roots, "root": roots[roots != initial_roots][indices]}
    )
