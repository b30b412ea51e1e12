"""Complete top-k neighbor lists with item pairs that co-occur only in wide baskets.

Such a pair gets its exact score in the tiles of its smallest shared basket; other tiles underestimate it. It is
therefore enough to emit the top ``k`` partners per query item from each tile and keep the maximum score for each pair.

A basket that fits in one block is searched exhaustively. In a larger basket, all members are first compared with its
*head* (the top-ranked members) to fill their neighbor lists. The remainder is searched only while the upper bound from
``wide_baskets`` can outrank an item's k-th neighbor.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.numbers import rank_key
from clicktrail.operators.baskets import cosine, top_k_neighbors, sqrt_ratio
from clicktrail.operators.membership import WideBasketIndex
from clicktrail.operators.ranking import top_k
from clicktrail.operators.tiles import query_group_count, map_tiles
from clicktrail.operators.wide_baskets import with_search_depth
from clicktrail.partitioning import prepare_skew_join_lookup
from clicktrail.sources.scratch import materialize

_HEAD_SIZE = 256


def _select_tile_top_k(
    k: int,
    decimals: int | None,
    seekers: pa.Table,
    partners: pa.Table,
    dots: np.ndarray,
) -> pa.RecordBatch:
    query_ids = seekers["item_id"].to_numpy()
    partner_ids = partners["item_id"].to_numpy()
    query_masses, partner_masses = (
        side["mass"].to_numpy().astype(np.float64) for side in (seekers, partners)
    )

    # These keys sort in the same order as ``rank_key`` applied to the cosine similarity.
    if decimals is None:
        keys = np.sqrt(dots * dots / np.outer(query_masses, partner_masses))
    else:
        keys = np.floor(
            dots
            / np.sqrt(query_masses)[:, None]
            / np.sqrt(partner_masses)
            * 10.0**decimals
            + 0.5
        )
    keys[query_ids[:, None] == partner_ids] = -1
    kth_key = np.partition(keys, -min(k, len(partners)), axis=1)[
        :, -min(k, len(partners)), None
    ]
    above = keys > kth_key
    tied = (keys == kth_key) & (kth_key >= 0)
    rows, columns = np.nonzero(
        above | (tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))
    )
    top_pairs = [
        query_ids[rows],
        partner_ids[columns],
        query_masses[rows],
        partner_masses[columns],
        dots[rows, columns],
    ]
    return pa.record_batch(
        top_pairs, names=["item_id", "neighbor_id", "mass_a", "mass_b", "dot"]
    )


@dataclass(frozen=True)
class WideNeighborSearch:
    """Refine neighbor lists from ``top_k_neighbors``. ``block_size`` (partners per block) must exceed ``k``."""

    wide: WideBasketIndex
    k: int
    decimals: int | None
    block_size: int

    def merged(self, neighbors: DataFrame, candidates: DataFrame) -> DataFrame:
        """Merge ``candidates`` into the top-k neighbor lists, keeping the maximum score for duplicate pairs."""
        score_columns = [
            name for name in ("dot", "similarity") if name in neighbors.columns
        ]
        combined = neighbors.drop("neighbor_rank").unionByName(
            candidates.select("item_id", "neighbor_id", *score_columns)
        )
        pairs = combined.repartition("item_id").groupBy("item_id", "neighbor_id")
        return top_k_neighbors(
            pairs.agg(*(F.max(name).alias(name) for name in score_columns)),
            self.k,
            self.decimals,
        )

    def last_entries(self, neighbors: DataFrame) -> DataFrame:
        """Return the k-th neighbor's rank key (``last_key``) and ID (``last_id``) for each item with a full list."""
        kth_neighbors = neighbors.filter(F.col("neighbor_rank") == self.k)
        kth_neighbors = kth_neighbors.select(
            "item_id", rank_key("similarity", self.decimals), "neighbor_id"
        )
        return kth_neighbors.toDF("item_id", "last_key", "last_id")

    def with_leading_partners(self, neighbors: DataFrame) -> DataFrame:
        """Merge in neighbors from baskets that fit in one block and from the heads of larger baskets."""
        members = partners = self.wide.members.select(
            "*", F.lit(0).alias("block"), query_group_count(F.col("size"))
        )
        if self.wide.widest > self.block_size:
            partners = members.filter(F.col("size") <= self.block_size).union(
                self._heads(members).drop("position")
            )
        return self.merged(neighbors, self._best_in_blocks(members, partners))

    def with_deep_partners(self, neighbors: DataFrame) -> DataFrame:
        """Finalize the output of ``with_leading_partners`` by searching beyond the basket heads.

        Skipped when there is only one wide basket, since its head already contains all the best partners.
        """
        if self.wide.widest <= self.block_size or self.wide.n_baskets == 1:
            return neighbors
        neighbors = materialize(neighbors)
        pending_queries = self._unsettled(neighbors)
        if pending_queries.isEmpty():
            return neighbors

        def get_block_index(position_column: str) -> Column:
            return F.floor((F.col(position_column) - self._head - 1) / self.block_size)

        queries = with_search_depth(
            pending_queries, self.wide.ordered, self._beats_last_entry, self._head
        )
        queries = materialize(
            queries.filter(F.col("depth") > self._head).select(
                "number", "item_id", "mass", "depth"
            )
        )
        queries = queries.withColumn(
            "block", F.explode(F.sequence(F.lit(0), get_block_index("depth")))
        )
        partners = self.wide.ordered.withColumn("block", get_block_index("position"))
        search_blocks = prepare_skew_join_lookup(
            queries.groupBy("number", "block").agg(query_group_count(F.count("*")))
        )
        sides = (
            side.join(search_blocks, ["number", "block"])
            for side in (queries, partners)
        )
        return self.merged(neighbors, self._best_in_blocks(*sides))

    @property
    def _head(self) -> int:
        return max(min(_HEAD_SIZE, self.block_size), self.k + 1)

    def _heads(self, members: DataFrame) -> DataFrame:
        large_basket_members = members.filter(F.col("size") > self.block_size)
        return top_k(
            large_basket_members,
            ["number"],
            self.wide.strongest_first,
            self._head,
            "position",
        )

    def _beats_last_entry(self, bound: Column, partner_id: Column) -> Column:
        key = rank_key(bound, self.decimals)
        return (key > F.col("last_key")) | (
            (key == F.col("last_key")) & (partner_id < F.col("last_id"))
        )

    def _unsettled(self, neighbors: DataFrame) -> DataFrame:
        """Return members whose upper bound at the end of the basket head still outranks their k-th neighbor."""
        head_ends = self._heads(self.wide.members).filter(
            F.col("position") == self._head
        )
        head_ends = prepare_skew_join_lookup(
            head_ends.select("number", F.struct("item_id", "rest", "mass").alias("end"))
        )
        bound = sqrt_ratio(
            F.col("rest"), F.col("end.rest"), F.col("mass"), F.col("end.mass")
        )
        members = self.wide.members.join(head_ends, "number").join(
            self.last_entries(neighbors), "item_id"
        )
        return members.filter(self._beats_last_entry(bound, F.col("end.item_id")))

    def _best_in_blocks(self, seekers: DataFrame, partners: DataFrame) -> DataFrame:
        id_type, mass_type = (
            seekers.schema[name].dataType.simpleString() for name in ("item_id", "mass")
        )
        schema = f"item_id {id_type}, neighbor_id {id_type}, mass_a double, mass_b double, dot double"
        top_pairs = map_tiles(
            self.wide,
            seekers,
            partners,
            functools.partial(_select_tile_top_k, self.k, self.decimals),
            schema,
        )
        return top_pairs.select(
            "item_id",
            "neighbor_id",
            F.col("dot").cast(mass_type),
            cosine().alias("similarity"),
        )
