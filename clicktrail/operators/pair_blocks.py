"""Adding up the pairs of narrow baskets inside tasks, so that the baskets are shuffled and not their pairs.

Items are dealt into *blocks*, and a block gets one copy of each basket that holds any of its own items. So it can
finish their rows of the overlap matrix one after the other (Gustavson, 1978), and hand on only what is wanted of them.
The number of blocks grows with the input, which bounds the memory of a task. What is known of an item travels once
per parcel and is held once per block, so a member is little more than a small number.

A sum of real weights is most of an item's description. To choose the contenders for a list, a block needs only the
*coarse* masses of the items that it does not own. It keeps every pair that they leave in doubt, and the few that it
hands on get their exact masses afterwards.

A *hot* item would draw too many baskets, so no block owns it. Its pairs are found from their other end, and those of
two hot items are left to the caller.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.baskets import Baskets
from clicktrail.operators.blocks import (
    best,
    min_block_count,
    dense_rank_ids,
    serialize_table,
    slice_groups_by_cost,
    concat_ranges,
    run_starts,
    unpacked,
)
from clicktrail.session import expose_package_to_workers

# A member takes four bytes of its block.
BLOCK_MEMBERS = 32_000_000

# The task that packs a member holds its whole row, and takes so many times fewer.
_PACKERS_PER_BLOCK = 16
# The arrays of so many products stay in the processor's cache.
_PRODUCTS_AT_ONCE = 1 << 16
_HOT = -1
_CARRIED = ("item_id", "mass", "far_mass", "far_bits")
_OF_MEMBERS = ("weight", "is_wide", "place")
# A coarse mass keeps five of the 52 bits of its fraction, and is the middle of the range that these leave.
_MIDDLE_BIT = 1 << 46
_COARSE_ERROR = _MIDDLE_BIT / 2**52

WeightCombiner = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _deduplicate_rows(rows: pa.Table, numbers: np.ndarray) -> pa.Table:
    places = np.empty(numbers.max() + 1, np.int64)
    places[numbers] = np.arange(len(rows))
    return rows.take(places)


def _quantize_masses(masses: np.ndarray) -> np.ndarray:
    return (masses.view(np.int64) & -_MIDDLE_BIT | _MIDDLE_BIT).view(np.float64)


def _replace_masses(items: pa.Table, masses: np.ndarray) -> pa.Table:
    return items.set_column(items.column_names.index("mass"), "mass", [masses])


def _with_quantized_masses(
    items: pa.Table, numbers: np.ndarray, weights: np.ndarray
) -> pa.Table:
    """The items as other blocks than their own know them. ``numbers`` and ``weights`` are those of their members.

    The items that only one basket holds all tie. They keep their masses, or a large basket would leave all in doubt.
    """
    masses = items["mass"].to_numpy()
    stays_exact = items["is_hot"].to_numpy() | ~((masses > 1e-300) & (masses < 1e300))
    with np.errstate(all="ignore"):
        stays_exact[numbers[weights * weights == masses[numbers]]] = True
    return _replace_masses(
        items, np.where(stays_exact, masses, _quantize_masses(masses))
    )


def _encode_weight_columns(weights: np.ndarray) -> dict[str, pa.Array]:
    """The commonest values as ``weight``, whose dictionary codes then fit a byte, and all others as ``rare_weight``."""
    values, places, counts = np.unique(weights, return_inverse=True, return_counts=True)
    commonest = np.argsort(-counts, kind="stable")
    is_common = (np.argsort(commonest) < 256)[places]
    common = np.where(is_common, weights, values[commonest[0]])
    return {
        "weight": pa.array(common),
        "rare_weight": pa.array(weights, mask=is_common),
    }


def _pack_block_payloads(
    batches: Iterable[pa.RecordBatch], one_way: bool, coarse: bool = False
) -> Iterator[pa.RecordBatch]:
    """For each ``block``, the ``members`` of the baskets that it needs of a partition, and their distinct ``items``.

    Both have the commonest items first, so the ``step`` from one member's item to the next is small. If pairs are
    wanted only ``one_way``, they are found from their rarer item, and a basket ends with the block's last own one.
    """
    if not (batches := list(filter(len, batches))):
        return
    members = pa.Table.from_batches(batches)
    described = [name for name in _OF_MEMBERS if name in members.column_names]
    baskets = dense_rank_ids(members["basket"])
    numbers = dense_rank_ids(members["item_id"])
    items = _deduplicate_rows(members.drop_columns(["basket", *described]), numbers)
    items = items.append_column("is_hot", pc.equal(items["block"], _HOT))
    masses = items["mass"].to_numpy()
    if coarse:
        items = _with_quantized_masses(items, numbers, members["weight"].to_numpy())
    commonest = pc.sort_indices(
        items,
        [("is_hot", "descending"), ("mass", "descending"), ("item_id", "ascending")],
    )
    items = items.take(commonest)
    masses = masses[commonest]
    numbers = np.argsort(commonest.to_numpy())[numbers]
    order = np.argsort(baskets.astype(np.int64) << 32 | numbers)
    baskets, numbers = baskets[order], numbers[order]
    columns = {name: members[name].to_numpy()[order] for name in described}
    if "weight" in columns:
        columns |= _encode_weight_columns(columns["weight"])
    starts = run_starts(baskets)
    owners = items["block"].to_numpy()

    owned = np.flatnonzero(owners[numbers] != _HOT)
    owned = owned[np.argsort(owners[numbers[owned]], kind="stable")]
    for first, stop in itertools.pairwise(
        [*run_starts(owners[numbers[owned]]), len(owned)]
    ):
        own = owned[first:stop]
        block = owners[numbers[owned[first]]]
        lasts = own[np.append(run_starts(baskets[own])[1:], len(own)) - 1]
        chosen = baskets[lasts]
        sizes = (
            lasts + 1 - starts[chosen]
            if one_way
            else np.diff(starts, append=len(baskets))[chosen]
        )
        rows = concat_ranges(starts[chosen], sizes)
        is_used = np.bincount(numbers[rows], minlength=len(items)) > 0
        steps = (
            np.diff((is_used.cumsum() - 1)[numbers[rows]], prepend=0) % is_used.sum()
        )
        copied = {
            "step": steps.astype(np.int32),
            "opens": np.diff(baskets[rows], prepend=-1) > 0,
        }
        copied |= {name: values.take(rows) for name, values in columns.items()}
        copied = serialize_table(pa.table(copied), ["weight", "rare_weight"])
        used = (
            items.drop_columns("block")
            .append_column("is_own", [owners == block])
            .filter(is_used)
        )
        if coarse:
            used = _replace_masses(
                used, np.where(used["is_own"], masses[is_used], used["mass"])
            )
        used = serialize_table(used, rising=["item_id"])
        yield pa.record_batch(
            {
                "block": pa.array([block], pa.int32()),
                "items": [used],
                "members": [copied],
            }
        )


def _deduplicate_items(parcels: pa.ChunkedArray) -> pa.RecordBatch:
    """The items of all parcels in the order of their ids. Repeats are dropped on the way, before they pile up."""
    tables = []
    for number, parcel in enumerate(parcels, start=1):
        tables.append(unpacked(parcel))
        if sum(map(len, tables)) > 2 * len(tables[0]) or number == len(parcels):
            items = pa.concat_tables(tables)
            tables = [_deduplicate_rows(items, dense_rank_ids(items["item_id"]))]
    return tables[0].combine_chunks().to_batches()[0]


def _compute_rank_keys(
    dots: np.ndarray, mass_a: np.ndarray, mass_b: np.ndarray, decimals: int | None
) -> np.ndarray:
    """``rank_key`` of the ``cosine``, by the same operations, so that the same pairs tie."""
    with np.errstate(all="ignore"):
        dots, bottom = dots.astype(np.float64), mass_a.astype(np.float64) * mass_b
        cosines = np.sqrt(dots * dots / bottom)
        far = np.flatnonzero(~((bottom >= 1e-200) & (bottom <= 1e200)))
        cosines[far] = np.nan_to_num(
            np.sqrt(dots[far] / mass_a[far]) * np.sqrt(dots[far] / mass_b[far])
        )
        return cosines if decimals is None else np.floor(cosines * 10.0**decimals + 0.5)


class _BasketBlock:
    """The baskets of one block. Its items are numbered in the order of their ids."""

    def __init__(self, parcels: pa.Table, meet: WeightCombiner | None, coarse: bool):
        self._meet = meet
        self._items = _deduplicate_items(parcels["items"])
        ids, self._masses, self._is_hot, is_own = (
            self._items[name].to_numpy(False)
            for name in ("item_id", "mass", "is_hot", "is_own")
        )
        self._bits = (
            self._items["bits"].fill_null(0).to_numpy()
            if "bits" in self._items.column_names
            else None
        )
        self._errors = None
        if coarse:
            self._errors = _COARSE_ERROR * (
                (_quantize_masses(self._masses) == self._masses)
                & ~self._is_hot
                & ~is_own
            )

        parts = defaultdict(list)
        for items, members in zip(
            map(unpacked, parcels["items"]), map(unpacked, parcels["members"])
        ):
            numbers = ids.searchsorted(items["item_id"].to_numpy()).astype(np.int32)
            parts["number"].append(
                numbers[members["step"].to_numpy().cumsum() % len(items)]
            )
            if "weight" in members.column_names:
                parts["weight"].append(
                    pc.coalesce(members["rare_weight"], members["weight"]).to_numpy()
                )
            for name in set(members.column_names) - {"step", "weight", "rare_weight"}:
                parts[name].append(members[name].to_numpy())
        self._numbers, opens, self._weights, self._is_wide, self._places = (
            np.concatenate(parts.pop(name)) if name in parts else None
            for name in ("number", "opens", *_OF_MEMBERS)
        )
        self._bounds = np.append(np.flatnonzero(opens), len(opens))
        self._own = np.flatnonzero(is_own[self._numbers])
        self._own = self._own[np.argsort(self._numbers[self._own], kind="stable")]

    def pairs(self, k: int | None, decimals: int | None) -> Iterator[pa.RecordBatch]:
        """What ``block_pairs`` returns of this block."""
        baskets = self._bounds.searchsorted(self._own, "right") - 1
        starts = self._bounds[baskets]
        sizes = (self._own if k is None else self._bounds[baskets + 1]) - starts
        for some in slice_groups_by_cost(
            self._numbers[self._own], sizes, _PRODUCTS_AT_ONCE
        ):
            a, b, dots, wide = self._summed(
                np.repeat(self._own[some], sizes[some]),
                concat_ranges(starts[some], sizes[some]),
            )
            if k is None:
                yield self._rows(np.minimum(a, b), np.maximum(a, b), dots, wide)
                continue
            kept = self._contenders(a, b, dots, k, decimals)
            yield self._rows(a[kept], b[kept], dots[kept], wide[kept])
            hot = np.flatnonzero(self._is_hot[b])
            hot = hot[np.argsort(b[hot], kind="stable")]
            kept = hot[
                best(
                    b[hot],
                    _compute_rank_keys(
                        dots[hot], self._masses[a[hot]], self._masses[b[hot]], decimals
                    ),
                    k,
                )
            ]
            yield self._rows(b[kept], a[kept], dots[kept], wide[kept])

    def _contenders(
        self,
        a: np.ndarray,
        b: np.ndarray,
        dots: np.ndarray,
        k: int,
        decimals: int | None,
    ) -> np.ndarray:
        """The places of the pairs that can be among the best ``k`` of their item ``a``."""
        mass_a, mass_b = self._masses[a], self._masses[b]
        if self._errors is None:
            return best(a, _compute_rank_keys(dots, mass_a, mass_b, decimals), k)
        errors = self._errors[b]
        lowest, highest = (
            _compute_rank_keys(dots, mass_a, mass_b * scale, decimals)
            for scale in (1 + errors, 1 - errors)
        )
        leaders = best(a, lowest, k)
        bars = np.minimum.reduceat(lowest[leaders], run_starts(a[leaders]))
        is_kept = (highest > lowest) & (
            highest >= np.repeat(bars, np.diff(run_starts(a), append=len(a)))
        )
        is_kept[leaders] = True
        return np.flatnonzero(is_kept)

    def _summed(self, own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
        """The distinct pairs of items among these pairs of members, in order, with ``dot`` and ``shares_wide``."""
        if self._meet:
            met = self._meet(self._places[own], self._places[other])
            own, other = own[met], other[met]
        keys = self._numbers[own].astype(np.int64) << 32 | self._numbers[other]
        if self._weights is None and self._is_wide is None:
            keys.sort()
        else:
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            own = own[order]
            other = other[order]
        starts = run_starts(keys)
        a = keys[starts] >> 32
        b = keys[starts] & 0xFFFFFFFF
        counts = np.diff(starts, append=len(keys))
        dots = (
            counts
            if self._weights is None
            else np.add.reduceat(self._weights[own] * self._weights[other], starts)
        )
        n_wide = (
            np.zeros_like(counts)
            if self._is_wide is None
            else np.add.reduceat(self._is_wide[own], starts)
        )
        kept = (a != b) & (n_wide < counts)
        a = a[kept]
        b = b[kept]
        dots = dots[kept]
        wide = n_wide[kept] > 0
        if self._bits is not None:
            sharing = np.flatnonzero(self._bits[a] & self._bits[b])
            dots[sharing] += self._chunk_dots(a[sharing], b[sharing]).astype(dots.dtype)
            wide[sharing] = True
        return a, b, dots, wide

    def _chunk_dots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """What the first chunk of wide baskets adds to pairs that share one of them."""
        if self._weights is None or not len(a):
            return np.bitwise_count((self._bits[a] & self._bits[b]).view(np.uint64))
        of_a, of_b = (
            self._items["weights"].take(end).flatten().to_numpy().reshape(len(end), -1)
            for end in (a, b)
        )
        return np.einsum("ij,ij->i", of_a, of_b)

    def _rows(
        self, a: np.ndarray, b: np.ndarray, dots: np.ndarray, wide: np.ndarray
    ) -> pa.RecordBatch:
        ends = {
            f"{name.removesuffix('_id')}_{side}": self._items[name].take(numbers)
            for name in _CARRIED
            if name in self._items.column_names
            for side, numbers in (("a", a), ("b", b))
        }
        return pa.record_batch({**ends, "dot": dots, "shares_wide": wide})


def _generate_block_pairs(
    batches: Iterable[pa.RecordBatch],
    k: int | None,
    decimals: int | None,
    meet: WeightCombiner | None,
    coarse: bool,
) -> Iterator[pa.RecordBatch]:
    if batches := list(filter(len, batches)):
        yield from filter(
            len,
            _BasketBlock(pa.Table.from_batches(batches), meet, coarse).pairs(
                k, decimals
            ),
        )


def _estimate_task_counts(baskets: Baskets) -> tuple[int, int]:
    """How many tasks pack the baskets, and the fewest blocks that keep all cores busy and are not too large."""
    demand = [
        (size, size * count)
        for size, count in baskets.sizes.groupBy("size").count().collect()
    ]
    cores = baskets.sizes.sparkSession.sparkContext.defaultParallelism
    wide = baskets.wide
    room = BLOCK_MEMBERS / (1 + wide.chunk_size / 4 if wide and wide.weighted else 1)
    n_packers = max(
        cores,
        math.ceil(_PACKERS_PER_BLOCK * sum(members for _, members in demand) / room),
    )
    has_values = baskets.weighted or "place" in baskets.narrow_members.columns
    return n_packers, min_block_count(demand, room / 2 if has_values else room, cores)


def compute_block_pairs(
    baskets: Baskets,
    k: int | None = None,
    decimals: int | None = None,
    meet: WeightCombiner | None = None,
) -> DataFrame:
    """The pairs ``item_a < item_b`` that share a narrow basket and are not both hot, with masses and far outlines.

    ``dot`` covers the narrow baskets and the first wide chunk, and ``shares_wide`` tells whether that added to it.
    With ``k``, pairs are directed, and only those are kept that can be among the ``most_similar`` of ``item_a``.
    With ``meet``, members have a ``place``, and two count as a pair only if it holds of their places.
    """
    members, (n_packers, n_blocks) = baskets.narrow_members, _estimate_task_counts(
        baskets
    )
    expose_package_to_workers(members.sparkSession)
    for outline in baskets.wide.outlines() if baskets.wide else ():
        members = members.join(outline, "item_id", "left")
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    if baskets.hot is not None:
        members = members.join(
            baskets.hot.withColumn("block", F.lit(_HOT)), "item_id", "left"
        )
        block = F.coalesce("block", block)

    types = dict(members.dtypes)
    weight = F.col("weight").cast(types["mass"])
    members = members.filter(F.col("basket").isNotNull()).withColumns(
        {"block": block, "weight": weight}
    )
    members = (members if baskets.weighted else members.drop("weight")).repartition(
        n_packers, "basket"
    )
    coarse = k is not None and baskets.weighted and types["mass"] == "double"
    pack = partial(_pack_block_payloads, one_way=k is None, coarse=coarse)
    parcels = members.mapInArrow(
        pack, "block int, items binary, members binary"
    ).repartitionById(n_blocks, "block")
    ends = (
        f"{name.removesuffix('_id')}_{side} {types[name]}"
        for name in _CARRIED
        if name in types
        for side in "ab"
    )
    schema = f"{', '.join(ends)}, dot {types['mass']}, shares_wide boolean"
    pairs = parcels.mapInArrow(
        partial(
            _generate_block_pairs, k=k, decimals=decimals, meet=meet, coarse=coarse
        ),
        schema,
    )
    return (
        pairs.drop("mass_b").join(baskets.masses.toDF("item_b", "mass_b"), "item_b")
        if coarse
        else pairs
    )
