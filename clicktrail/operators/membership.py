"""Bitmap index of item membership in wide baskets, split into chunks of bounded size.

Wide baskets get a zero-based ``number`` by descending size, and consecutive numbers form a ``chunk``. An item has one
row per chunk it occurs in, with one bit per basket. Row size is therefore independent of the number of crawlers, and a
chunk's contribution to the overlap of two items takes one bitwise ``AND``, or a short dot product if they are weighted.

The first chunk is small enough to attach to each item during narrow-basket pair generation. For the remaining (*far*)
chunks, only a summary (*outline*) is attached. It bounds their contribution, so few pairs need to be joined with them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.numbers import rank_key
from clicktrail.operators.ranking import SortOrder, rank_within
from clicktrail.partitioning import prepare_skew_join_lookup
from clicktrail.sources.scratch import materialize_all

WORD_BITS = 64
# Dot products are unrolled into partial sums of this many terms to keep each aggregate small enough to compile.
_TERMS_PER_PART = 16

# Prevents floating-point error from failing a bound that holds with equality.
_ROUNDING_SAFETY_FACTOR = 1 + 1e-9
_STRENGTH_DECIMALS = 14


def squares() -> Column:
    """Return an aggregate expression for the sum of squared weights."""
    return F.sum(F.col("weight") * F.col("weight"))


def _intersect_bits(col_prefix: str) -> Column:
    return F.coalesce(
        F.col(f"{col_prefix}_a").bitwiseAND(F.col(f"{col_prefix}_b")), F.lit(0)
    )


@dataclass(frozen=True)
class WideBasketIndex:
    """The ``members`` and ``bit_sets`` of ``n_baskets`` wide baskets. ``widest`` is the size of the largest basket.

    A member row has its basket's ``number`` and ``size``, its ``item_id``, ``weight`` and ``mass``, and ``rest``, the
    item's cumulative mass over this basket and all wider ones. A bit set row has ``item_id``, ``chunk``, ``bits``,
    ``chunk_mass`` and, unless all weights are 1, ``weights``.
    """

    members: DataFrame
    bit_sets: DataFrame
    n_baskets: int
    widest: int
    chunk_size: int

    @classmethod
    def of(
        cls,
        members: DataFrame,
        n_baskets: int,
        widest: int,
        weighted: bool,
        max_chunk_size: int,
    ) -> WideBasketIndex:
        """Build and materialize the index from ``members`` of numbered baskets, preserving their extra columns."""
        chunk_size = min(n_baskets, max_chunk_size, WORD_BITS)
        members = members.withColumn("chunk", F.expr(f"number div {chunk_size}"))
        bit = (F.col("number") % chunk_size).cast("int")
        agg_exprs = [
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(
                "bits"
            )
        ]
        if weighted:
            weights = (
                F.sum(F.when(bit == offset, F.col("weight")).otherwise(0.0))
                for offset in range(chunk_size)
            )
            agg_exprs.append(F.array(*weights).alias("weights"))
        bit_sets = members.groupBy("item_id", "chunk").agg(
            squares().alias("chunk_mass"), *agg_exprs
        )

        running_mass = squares().over(
            Window.partitionBy("item_id", "chunk").orderBy("number")
        )
        if n_baskets > chunk_size:
            prior_chunks = (
                Window.partitionBy("item_id")
                .orderBy("chunk")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            prior_mass = bit_sets.select(
                "item_id",
                "chunk",
                F.sum("chunk_mass").over(prior_chunks).alias("before"),
            )
            members = members.join(prior_mass, ["item_id", "chunk"])
            running_mass = running_mass + F.coalesce("before", F.lit(0))
        members = members.withColumn("rest", running_mass).drop("chunk", "before")
        return cls(*materialize_all(members, bit_sets), n_baskets, widest, chunk_size)

    @property
    def weighted(self) -> bool:
        """Whether the bit sets have weights."""
        return "weights" in self.bit_sets.columns

    @property
    def has_far_chunks(self) -> bool:
        """Whether the baskets span more than one chunk."""
        return self.n_baskets > self.chunk_size

    @property
    def strongest_first(self) -> SortOrder:
        """Sort order for a basket's members: ``rest / mass`` descending. Equal ratios tie despite rounding error."""
        ratio = F.col("rest") / F.col("mass")
        return [
            (
                rank_key(F.sqrt(ratio), _STRENGTH_DECIMALS) if self.weighted else ratio
            ).desc(),
            "item_id",
        ]

    @cached_property
    def ordered(self) -> DataFrame:
        """The members with their one-based ``position`` in ``strongest_first`` order."""
        return rank_within(self.members, ["number"], self.strongest_first, "position")

    def outlines(self) -> list[DataFrame]:
        """Return per-item summaries for pair generation: the first chunk, and the far chunks' mass and ORed bits."""
        first_chunk = self.bit_sets.filter("chunk = 0").drop("chunk", "chunk_mass")
        if not self.has_far_chunks:
            return [first_chunk]
        merged_bits = F.expr(
            f"bit_or(shiftleft(bits, int(chunk % {WORD_BITS // self.chunk_size}) * {self.chunk_size}))"
        )
        far_chunks = self.bit_sets.filter("chunk > 0").groupBy("item_id")
        return [
            first_chunk,
            prepare_skew_join_lookup(
                far_chunks.agg(
                    F.sum("chunk_mass").alias("far_mass"), merged_bits.alias("far_bits")
                )
            ),
        ]

    def chunk_dot(self, agg_func: Callable[[Column], Column]) -> Column:
        """Aggregate the contribution of bit sets ``_a`` and ``_b`` to a pair's ``dot``; null if no basket is shared.

        ``agg_func`` should be a sum if the pair has one row per chunk, or a max if its rows repeat the same chunk.
        """
        if not self.weighted:
            return agg_func(
                F.when(
                    _intersect_bits("bits") != 0, F.bit_count(_intersect_bits("bits"))
                )
            )
        parts = []
        for start in range(0, self.chunk_size, _TERMS_PER_PART):
            bits = range(start, min(start + _TERMS_PER_PART, self.chunk_size))
            has_overlap = (
                F.shiftrightunsigned(_intersect_bits("bits"), start).bitwiseAND(
                    (1 << len(bits)) - 1
                )
                != 0
            )
            dot_sql = " + ".join(
                f"get(weights_a, {bit}) * get(weights_b, {bit})" for bit in bits
            )
            parts.append(agg_func(F.when(has_overlap, F.expr(dot_sql))))
        return F.when(
            F.coalesce(*parts).isNotNull(),
            sum(F.coalesce(part, F.lit(0.0)) for part in parts),
        )

    def far_bound(self) -> Column:
        """Return an upper bound on the far chunks' contribution; null if summaries ``_a`` and ``_b`` are disjoint.

        A bit set in only one summary represents at least one basket that does not contain the other item.
        """
        if self.weighted:
            upper_bound = (
                F.sqrt("far_mass_a") * F.sqrt("far_mass_b") * _ROUNDING_SAFETY_FACTOR
            )
        else:
            bounds = (
                f"far_mass_{side} - bit_count(far_bits_{side} & ~far_bits_{other})"
                for side, other in ("ab", "ba")
            )
            upper_bound = F.least(*map(F.expr, bounds))
        return F.when(_intersect_bits("far_bits") != 0, upper_bound)

    def with_wide_dot(self, pairs: DataFrame, first_chunk: int = 0) -> DataFrame:
        """Add ``wide_dot``, each pair's overlap from ``first_chunk`` onward; null if no basket is shared there.

        ``pairs`` must be distinct and have ``item_a``, ``item_b`` and their masses. Each pair is looked up in the
        chunks of its less frequent item.
        """
        a_is_rarer = F.col("mass_a") <= F.col("mass_b")
        rare_item = F.when(a_is_rarer, F.col("item_a")).otherwise(F.col("item_b"))
        frequent_item = F.when(a_is_rarer, F.col("item_b")).otherwise(F.col("item_a"))
        bit_sets = self.bit_sets.filter(F.col("chunk") >= first_chunk).drop(
            "chunk_mass"
        )

        def alias_bit_sets(item_col: str, suffix: str) -> DataFrame:
            renames = {
                "item_id": item_col,
                "bits": f"bits{suffix}",
                "weights": f"weights{suffix}",
            }
            return bit_sets.withColumnsRenamed(renames)

        passthrough_cols = (
            F.max(name).alias(name)
            for name in pairs.columns
            if name not in ("item_a", "item_b")
        )
        return (
            pairs.withColumns({"rarer": rare_item, "commoner": frequent_item})
            .join(alias_bit_sets("rarer", "_a"), "rarer", "left")
            .join(alias_bit_sets("commoner", "_b"), ["commoner", "chunk"], "left")
            .groupBy("item_a", "item_b")
            .agg(*passthrough_cols, self.chunk_dot(F.sum).alias("wide_dot"))
        )
