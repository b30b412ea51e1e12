"""Find passages in texts within an edit budget, using q-gram filtering and banded alignment.

A passage of ``m`` characters that occurs with at most ``k`` edits leaves ``m + 1 - q * (k + 1)`` of its q-grams intact,
on at most ``k + 1`` adjacent diagonals (the q-gram lemma). As in Rasmussen, Stoye and Myers (2006), shared q-grams
are counted against whole items in overlapping bands of diagonals, and a passage is aligned only in the bands where it
reaches the bound. Passages start at every character of an item, and the filter has no false negatives.

The q-grams of most items are counted only near their anchors (see ``qgram_anchors``), so that a frequent q-gram in a
text does not produce a hit for every item that contains it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from clicktrail.llm.qgram_anchors import (
    AnchorIndex,
    GramTable,
    HashedGrams,
    always_anchored,
)
from clicktrail.llm.texts import (
    as_lists,
    as_structs,
    character_table,
    code_points,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    slice_by_size,
)

# Separates concatenated texts and never occurs in a passage.
_FILLER = "\0"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 4096
_OFFSET_BITS = 0xFFFFFFFF
# Tolerance for floating-point error when summing many fractional hits.
_ROUNDING = 0.01


def _casefold_code_point(character: str) -> int:
    return ord(
        character.casefold()[0] if character.isalnum() or character == _FILLER else " "
    )


def _normalize(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Casefold letters and digits, and collapse each run of other characters, except ``_FILLER``, to one space.

    Return the resulting code points and a mask of the input characters that were retained.
    """
    folded = character_table(_casefold_code_point).take(code_points(text))
    keep_mask = folded != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    return folded[keep_mask], keep_mask


def normal_form(text: str) -> str:
    """Return the normalized form of ``text`` that is used for matching."""
    return (
        _normalize(text.replace(_FILLER, " "))[0].tobytes().decode("utf-32-le").strip()
    )


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds: up to ``error_rate`` edits per character, capped so that at least one q-gram stays intact.

    A passage is a whole item, however short, or any substring of it that contains ``passage_chars`` characters, or
    ``passage_words`` whole words and ``min_chars`` characters.
    """

    passage_chars: int = 100
    min_chars: int = 24
    error_rate: float = 0.1
    q: int = 7
    passage_words: int = 13

    def __post_init__(self):
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q, min_chars and passage_chars must be positive and in this order"
            )
        if self.passage_words < 1:
            raise ValueError("passage_words must be positive")

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of edits allowed for a passage of this length."""
        return np.minimum(
            np.floor(self.error_rate * length + 1e-9).astype(np.int64),
            length // self.q - 1,
        )

    def for_length(self, length: int) -> MatchRule:
        """Return the rule for indexing an item of this length. It finds the same passages within the same budget.

        Short items need few hits, and would weaken the filter for all others. An item shorter than q is its own q-gram.
        """
        q = min(self.q, length)
        return self if length >= self.min_chars else replace(self, q=q, min_chars=q)

    def shortest_passages(self, item: str) -> np.ndarray:
        """Return the minimum passage length at each start position of a normalized item where a passage fits."""
        if 0 < len(item) < self.min_chars:
            return np.array([len(item)])
        spaces = np.flatnonzero(code_points(item) == ord(" "))
        word_starts = np.append(0, spaces + 1)
        word_ends = np.append(spaces, [len(item), len(item) + 1])
        starts = np.arange(len(item))
        ends = word_ends.take(
            np.searchsorted(word_starts, starts) + self.passage_words - 1, mode="clip"
        )
        ends[:1] = np.minimum(ends[:1], len(item))
        lengths = np.clip(ends - starts, self.min_chars, self.passage_chars)
        return lengths[starts + lengths <= len(item)]


class PassageIndex:
    """A hash index of the q-grams of normalized items. Hash collisions can only add candidates.

    Passages are numbered by start position across all items, and each start is represented by its shortest match.
    Passages of twice ``passage_chars`` need not be checked, as one of their halves has an equal or lower error rate.
    """

    def __init__(self, items: list[str], rule: MatchRule):
        self.q = rule.q
        self.intact_share = max(0.0, 1 - rule.q * rule.error_rate)
        sizes = np.array([len(item) for item in items])
        min_lengths = [rule.shortest_passages(item) for item in items]
        self.chars = code_points("".join(items))
        self.item_starts = sizes_to_offsets(sizes)
        self.first_passages = sizes_to_offsets(
            np.array([len(lengths) for lengths in min_lengths])
        )
        # Minimum passage length at each offset, or zero where no passage starts.
        self.shortest = np.zeros(
            len(self.chars), np.min_scalar_type(2 * rule.passage_chars)
        )
        self.shortest[
            concat_ranges(self.item_starts[:-1], np.diff(self.first_passages))
        ] = np.concatenate(min_lengths)

        self.longest = min(2 * rule.passage_chars - 1, int(sizes.max()))
        lengths = np.arange(self.longest + 1)
        self.budgets = rule.budget(lengths)
        # For each length, the minimum number of hits in any match at least that long.
        self.needed = np.minimum.accumulate(
            (lengths + 1 - self.q * (self.budgets + 1))[::-1]
        )[::-1]
        self.fewest = int(self.needed[self.shortest[self.shortest > 0].min()])
        # A band is two strips of diagonals, each shared with an adjacent band, so every match lies within one band.
        self.strip = int(self.budgets.max()) + 1
        self.reach = self.longest + 2 * self.strip

        hashes = self._hashes(self.chars)
        starts = self.item_starts[:-1]
        n_grams = sizes - self.q + 1
        is_anchored = always_anchored(self.budgets, self.q)[
            [lengths.min() for lengths in min_lengths]
        ]
        self.anchors = AnchorIndex(
            self.chars, hashes, starts[is_anchored], sizes[is_anchored], self.q
        )
        offsets = concat_ranges(starts[is_anchored], n_grams[is_anchored])
        self.near_anchors = GramTable(
            offsets,
            self._own_slots(self._items(offsets), hashes[offsets]),
            len(self.chars),
        )
        self.everywhere = HashedGrams(
            concat_ranges(starts[~is_anchored], n_grams[~is_anchored]), hashes
        )

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return, per text, each run of ``n_found`` consecutive matching passages of an ``item``, from ``passage`` on.

        ``edits`` is the lowest edit distance in the run, and ``end`` is the character offset at which its matches end.
        """
        strings = texts.to_pylist()
        separator = _FILLER * (self.strip + self.q)
        chars, keep_mask = _normalize(separator.join(["", *strings, ""]))
        starts, edits, ends = self._matches(chars)

        text_starts = sizes_to_offsets(
            np.array([len(text) + len(separator) for text in strings])
        ) + len(separator)
        ends = np.flatnonzero(keep_mask)[ends - 1] + 1 if len(ends) else ends
        text_idx = np.searchsorted(text_starts, ends) - 1
        keys = (text_idx << 32) | starts
        order = np.lexsort((ends, edits, keys))
        best_idx = order[run_starts(keys[order])]
        runs = run_starts(keys[best_idx] - np.arange(len(best_idx)))
        run_offsets = starts[best_idx[runs]]
        items = self._items(run_offsets)
        matches = as_structs(
            item=items,
            passage=self.first_passages[items] + run_offsets - self.item_starts[items],
            n_found=np.diff(runs, append=len(best_idx)),
            edits=np.minimum.reduceat(edits[best_idx], runs),
            end=np.maximum.reduceat((ends - text_starts[text_idx])[best_idx], runs),
        )
        return as_lists(
            matches, np.bincount(text_idx[best_idx[runs]], minlength=len(texts))
        )

    def _items(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.item_starts, offsets, "right") - 1

    def _hashes(self, chars: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(chars) - self.q + 1, np.uint32)
        for step in range(self.q):
            hashes += chars[step : step + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes

    def _own_slots(self, items: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Map q-gram hashes to slots in a table where each item has its own range of one slot per character."""
        starts = self.item_starts.take(items)
        return starts + (hashes * (self.item_starts.take(items + 1) - starts) >> 32)

    def _matches(self, chars: np.ndarray) -> np.ndarray:
        matches = [np.empty((3, 0), np.int64)]
        for positions, offsets in self._hits(chars):
            # Comparing the first character filters out most hash collisions.
            same_first_char = chars.take(positions) == self.chars.take(offsets)
            candidates = self._candidates(
                self._dense_hits(positions[same_first_char], offsets[same_first_char])
            )
            for start in range(0, len(candidates), _BANDS_AT_ONCE):
                matches += self._align(
                    chars, candidates[start : start + _BANDS_AT_ONCE]
                )
        return np.concatenate(matches, axis=1)

    def _hits(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text positions and item offsets of shared q-grams, in batches of bounded size.

        For every match, at least one batch contains all of its hits.
        """
        hashes = self._hashes(chars)
        yield from self._batches(self.everywhere, *self.everywhere.find(hashes))
        for anchors in self.anchors.hits(chars, hashes, _HITS_AT_ONCE):
            starts, sizes = self._surroundings(*anchors, len(hashes))
            for batch in slice_by_size(sizes, _HITS_AT_ONCE):
                probes = concat_ranges(starts[batch], sizes[batch])
                slots = self._own_slots(
                    probes >> 32, hashes.take(probes & _OFFSET_BITS)
                )
                found, slot_starts, n_hits = self.near_anchors.find(slots)
                yield from self._batches(
                    self.near_anchors, probes[found], slot_starts, n_hits
                )

    def _surroundings(
        self, positions: np.ndarray, offsets: np.ndarray, n_positions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text ranges that matches around these anchors can cover, as packed (item, start) and size."""
        items = self._items(offsets)
        before = (
            np.minimum(offsets - self.item_starts[items], self.longest) + self.strip
        )
        after = (
            np.minimum(self.item_starts[items + 1] - offsets, self.longest) + self.strip
        )
        starts = np.sort((items << 32) | np.maximum(positions - before, 0))
        ends = np.sort((items << 32) | np.minimum(positions + after, n_positions))
        is_range_start = starts > np.append(-1, ends)[:-1]
        return (
            starts[is_range_start],
            ends[np.roll(is_range_start, -1)] - starts[is_range_start],
        )

    def _batches(
        self,
        table: GramTable,
        positions: np.ndarray,
        slot_starts: np.ndarray,
        n_hits: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slice_by_size(n_hits, _HITS_AT_ONCE):
            # Batches overlap so that every match lies entirely within one of them.
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + self.reach),
            )
            offsets = table.offsets[concat_ranges(slot_starts[batch], n_hits[batch])]
            yield np.repeat(positions[batch] & _OFFSET_BITS, n_hits[batch]), offsets

    def _dense_hits(self, positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the hits that have enough nearby hits in the same band, as sorted, packed (band, offset) keys."""
        strips = (positions - offsets + len(self.chars)) // self.strip
        dense_hits = []
        # Bands are numbered by their second strip, so each hit is in one odd and one even band.
        for bands in (strips | 1, (strips + 1) & ~1):
            hits = (bands << 32) | offsets
            hits.sort()
            last_hits = hits[self.fewest - 1 :]
            first_idx = np.flatnonzero(
                last_hits - hits[: len(last_hits)] < self.longest
            )
            dense_hits.append(
                hits[
                    concat_ranges(
                        first_idx,
                        np.minimum(np.diff(first_idx, append=len(hits)), self.fewest),
                    )
                ]
            )
        hits = np.sort(np.concatenate(dense_hits))
        return hits[run_starts(hits)]

    def _candidates(self, hits: np.ndarray) -> np.ndarray:
        """Return the passages that have enough ``hits`` in a band, as packed (band, start) keys.

        A match of ``m`` characters has at least ``intact_share * m + 1 - q`` hits. The cumulative surplus of hits over
        that rate along a band lets all lengths be tested at once.
        """
        gaps = np.diff(hits, prepend=-1)
        # No match spans a gap as long as the longest passage, so such a gap gets a penalty that outweighs all hits.
        surplus = np.cumsum(
            1 - np.where(gaps < self.longest, self.intact_share * gaps, 0)
        )
        surplus -= np.cumsum(gaps >= self.longest) * (len(hits) + self.q)
        suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]

        def may_match(
            first_idx: np.ndarray,
            lookbacks: np.ndarray | int,
            min_hits: np.ndarray | int,
        ) -> np.ndarray:
            last_idx = first_idx + min_hits - 1
            max_gain = suffix_max.take(last_idx, mode="clip") - surplus[first_idx]
            in_range = (last_idx < len(hits)) & (
                hits.take(last_idx, mode="clip") - hits[first_idx] + lookbacks
                < self.longest
            )
            return in_range & (
                max_gain + self.q + _ROUNDING
                >= self.intact_share * (lookbacks + self.q)
            )

        # Assign each start to the first hit at or after it. The lookback is the distance between the two.
        first_idx = np.flatnonzero(may_match(np.arange(len(hits)), 0, self.fewest))
        n_starts = np.minimum(
            gaps[first_idx],
            np.minimum((hits[first_idx] & _OFFSET_BITS) + 1, self.longest),
        )
        first_idx, lookbacks = np.repeat(first_idx, n_starts), concat_ranges(
            np.zeros_like(n_starts), n_starts
        )
        candidates = hits[first_idx] - lookbacks
        min_lengths = self.shortest[candidates & _OFFSET_BITS]
        return candidates[
            (min_lengths > 0)
            & may_match(first_idx, lookbacks, self.needed[min_lengths])
        ]

    def _align(self, chars: np.ndarray, candidates: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the start, edit distance and end position in the text of each candidate's shortest matching passage.

        All candidates advance together, one character at a time, and are dropped once they match or no longer can.
        """
        starts = candidates & _OFFSET_BITS
        band_starts = ((candidates >> 32) - 1) * self.strip - len(self.chars) + starts
        max_lengths = np.minimum(
            self.item_starts[self._items(starts) + 1] - starts, self.longest
        )
        shifts = np.arange(2 * self.strip)[:, None]
        costs = np.zeros(
            (len(shifts), len(starts)), np.min_scalar_type(self.longest + self.strip)
        )
        for length in range(1, self.longest + 1):
            next_costs = costs + (
                chars.take(band_starts + (length - 1) + shifts, mode="clip")
                != self.chars[starts + length - 1]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            # Propagate runs of insertions, doubling the step size on each pass.
            for step in (1 << bit for bit in range((self.strip - 1).bit_length())):
                np.minimum(
                    next_costs[step:], next_costs[:-step] + step, out=next_costs[step:]
                )
            costs, edits = next_costs, next_costs.min(axis=0)
            matched = (length >= self.shortest[starts]) & (
                edits <= self.budgets[length]
            )
            if matched.any():
                yield np.stack(
                    [
                        starts[matched],
                        edits[matched],
                        band_starts[matched]
                        + costs[:, matched].argmin(axis=0)
                        + length,
                    ]
                )
            active = (
                ~matched & (length < max_lengths) & (edits <= self.budgets[max_lengths])
            )
            if not active.any():
                return
            if not active.all():
                starts = starts[active]
                band_starts = band_starts[active]
                max_lengths = max_lengths[active]
                costs = costs.compress(active, 1)
