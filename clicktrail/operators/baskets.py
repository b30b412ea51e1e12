"""Prepare *baskets* of items, such as users or sessions, for computing item co-occurrence.

The input has one row per ``basket`` and ``item_id``, with an optional positive ``weight``. An item's ``mass`` is its
squared L2 norm, and a pair's ``dot`` is the dot product of its weights. Without weights, these are the number of
baskets containing the item and the number containing both items.

Only *narrow* baskets, typically those with up to ``MAX_NARROW`` items, are self-joined into pairs. *Wide* baskets are
stored in a ``WideBasketIndex`` and handled by the exact searches in ``wide_baskets`` and ``wide_neighbors``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.numbers import rank_key
from clicktrail.operators.membership import WORD_BITS, WideBasketIndex, squares
from clicktrail.operators.ranking import rank_within, top_k
from clicktrail.partitioning import repartition_for_fanout
from clicktrail.session import run_concurrently
from clicktrail.sources.scratch import materialize
from clicktrail.sources.tables import literal_table

MAX_NARROW = 1024

# An item is a hot key if it appears in more than this many baskets.
HOT_BASKETS = 16_384

PAIR = ["item_a", "item_b", "mass_a", "mass_b"]

# Up to this many wide baskets are numbered on the driver; larger counts use a distributed ranking.
_FEW_BASKETS = 256


@dataclass(frozen=True)
class Baskets:
    """Basket members and item ``masses``, split by basket size. ``wide`` is ``None`` if there are no wide baskets.

    ``sizes`` holds the ``size`` of each narrow basket. ``hot`` holds the hot item ids, or is ``None`` if none exist.
    """

    masses: DataFrame
    narrow_members: DataFrame
    wide: WideBasketIndex | None
    sizes: DataFrame
    hot: DataFrame | None
    weighted: bool

    def narrow(self, *item_lookups: DataFrame) -> DataFrame:
        """Left-join narrow basket members to ``item_lookups`` and repartition by basket for pair generation."""
        members = self.narrow_members
        for lookup in item_lookups:
            members = members.join(lookup, "item_id", "left")
        return repartition_for_fanout(members, "basket")

    def with_few_wide(self) -> Baskets:
        """Reclassify wide baskets with up to ``MAX_NARROW`` items as narrow, flagging them with ``is_wide``.

        A low threshold makes a fixed fraction of all baskets wide, so each item's bitsets grow with the input.
        Aggregating these baskets with the narrow ones keeps the cost per basket constant.
        """
        wide = self.wide
        if wide is None or wide.n_baskets <= WORD_BITS:
            return self
        small, large = (
            wide.members.filter(f"size {op} {MAX_NARROW}") for op in ("<=", ">")
        )
        members = self.narrow_members.withColumn("is_wide", F.lit(False))
        members = members.union(small.select(*self.narrow_members.columns, F.lit(True)))
        if wide.widest <= MAX_NARROW:
            wide = None
        else:
            n_large = large.agg(F.max("number")).first()[0] + 1
            wide = WideBasketIndex.of(
                large.drop("rest"), n_large, wide.widest, self.weighted, wide.chunk_size
            )
        sizes = self.sizes.union(small.select("basket", "size").distinct())
        return replace(self, narrow_members=members, wide=wide, sizes=sizes)


def split_baskets(
    members: DataFrame,
    max_narrow: int = MAX_NARROW,
    max_chunk_size: int = WORD_BITS,
    strict: bool = False,
) -> Baskets:
    """Split ``members`` into narrow and wide baskets. The size limits affect performance only, not results.

    ``members`` is scanned several times, so it should be materialized.

    Searching a basket uses the bitsets of all wider baskets. If these have more words than the basket has members,
    generating pairs is cheaper, so the basket is treated as narrow unless ``strict`` is set.
    """
    spark = members.sparkSession
    weighted = "weight" in members.columns
    if not weighted:
        members = members.withColumn("weight", F.lit(1))
    is_wide = F.col("size") > max_narrow
    widest_first = [F.desc("size"), "basket"]

    def compute_item_stats() -> tuple[DataFrame, DataFrame | None]:
        # Materialize because masses become grouping keys, and floating-point sums can change on recomputation.
        items = materialize(
            members.groupBy("item_id").agg(
                squares().alias("mass"), F.count("*").alias("n_baskets")
            )
        )
        hot_items = items.filter(F.col("n_baskets") > HOT_BASKETS).select("item_id")
        return items.drop("n_baskets"), (
            None if hot_items.isEmpty() else materialize(hot_items)
        )

    def compute_basket_sizes() -> tuple[DataFrame, list]:
        sizes = materialize(members.groupBy("basket").agg(F.count("*").alias("size")))
        return sizes, sizes.filter(is_wide).orderBy(*widest_first).take(
            _FEW_BASKETS + 1
        )

    (masses, hot_items), (narrow_sizes, widest) = run_concurrently(
        spark, compute_item_stats, compute_basket_sizes
    )
    sizes = narrow_sizes.filter(is_wide)
    members, wide = members.join(masses, "item_id"), None
    if widest:
        if len(widest) <= _FEW_BASKETS:
            numbered = [(*basket, number) for number, basket in enumerate(widest)]
            sizes, n_wide = literal_table(
                spark, numbered, f"{sizes.schema.toDDL()}, number long"
            ), len(widest)
        else:
            sizes = rank_within(sizes, [], widest_first, "number").withColumn(
                "number", F.col("number") - 1
            )
            sizes = materialize(
                sizes
                if strict
                else sizes.filter(F.col("number") < WORD_BITS * F.col("size"))
            )
            n_wide = sizes.count()
        wide = WideBasketIndex.of(
            members.join(sizes, "basket"),
            n_wide,
            widest[0]["size"],
            weighted,
            max_chunk_size,
        )
        members, narrow_sizes = (
            df.join(sizes, "basket", "left_anti") for df in (members, narrow_sizes)
        )
    return Baskets(
        masses,
        members.select("basket", "item_id", "mass", "weight"),
        wide,
        narrow_sizes,
        hot_items,
        weighted,
    )


def generate_item_pairs(narrow_members: DataFrame) -> DataFrame:
    """Self-join narrow baskets into item pairs, with the weight product as ``dot``.

    Input columns other than ``basket`` get the suffixes ``_a`` and ``_b``.
    """

    def with_suffix(suffix: str) -> DataFrame:
        members = narrow_members.withColumnRenamed("item_id", "item")
        return members.withColumnsRenamed(
            {name: name + suffix for name in members.columns if name != "basket"}
        )

    return (
        with_suffix("_a")
        .join(with_suffix("_b").hint("merge"), "basket")
        .filter(F.col("item_a") < F.col("item_b"))
        .withColumn("dot", F.col("weight_a") * F.col("weight_b"))
    )


def sqrt_ratio(
    num_a: Column, num_b: Column, denom_a: Column, denom_b: Column
) -> Column:
    """Return the square root of ``num_a * num_b / (denom_a * denom_b)``.

    Dividing exact products once ensures that equal count ratios produce identical doubles, preserving ties. The
    fallback divides first, and is used only for weights whose products risk overflow or underflow.
    """
    denom = denom_a.cast("double") * denom_b
    fallback = F.sqrt(num_a / denom_a) * F.sqrt(num_b / denom_b)
    return F.when(
        denom.between(1e-200, 1e200), F.sqrt(num_a.cast("double") * num_b / denom)
    ).otherwise(fallback)


def cosine(dot: Column | str = "dot") -> Column:
    """Compute cosine similarity from a pair's dot product and its ``mass_a`` and ``mass_b`` columns."""
    dot = F.col(dot) if isinstance(dot, str) else dot
    return sqrt_ratio(dot, dot, F.col("mass_a"), F.col("mass_b"))


def top_k_neighbors(
    neighbors: DataFrame, k: int, decimals: int | None = None
) -> DataFrame:
    """Return each item's top ``k`` neighbors by similarity, breaking ties by lowest id.

    If ``decimals`` is given, similarity is rounded to that precision for ranking.
    """
    order = [rank_key("similarity", decimals).desc(), "neighbor_id"]
    return top_k(neighbors, ["item_id"], order, k, "neighbor_rank")
