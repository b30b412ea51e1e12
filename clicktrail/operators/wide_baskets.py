"""Similarity search within wide baskets (e.g. a crawler visiting the whole catalog) without enumerating all pairs.

If the smallest basket two items share is a given wide basket, their cosine similarity is at most
``sqrt(rest_a / mass_a * rest_b / mass_b)``, the suffix bound of Anastasiu and Karypis (L2AP, 2014). The basket is
sorted by ``rest / mass``, so the candidate partners of any member (the *query* item) form a prefix of it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.baskets import PAIR, sqrt_ratio
from clicktrail.operators.ranking import ordered_list
from clicktrail.partitioning import prepare_skew_join_lookup, repartition_for_fanout

_BLOCK_SIZE = 128


def with_search_depth(
    queries: DataFrame,
    wide_members: DataFrame,
    is_candidate: Callable[[Column, Column], Column],
    offset: int = 0,
) -> DataFrame:
    """Add the ``depth`` beyond which no partner satisfies ``is_candidate(cosine_bound, partner_id)``.

    Uses exponential search starting after the basket's first ``offset`` members, so the depth is at most twice the
    required depth and each basket has fewer than 64 probes.
    """
    distance = F.col("position") - offset
    probes = prepare_skew_join_lookup(
        wide_members.filter((distance > 0) & (F.bit_count(distance) == 1))
        .groupBy("basket")
        .agg(
            ordered_list(
                F.struct("position", "item_id", "rest", "mass"), "position"
            ).alias("probes")
        )
    )

    def can_prune(probe: Column) -> Column:
        bound = sqrt_ratio(F.col("rest"), probe["rest"], F.col("mass"), probe["mass"])
        return ~is_candidate(bound, probe["item_id"])

    first_pruned = F.get(F.filter("probes", can_prune), 0)["position"]
    return (
        queries.join(probes, "basket")
        .withColumn("depth", F.coalesce(first_pruned - 1, "size"))
        .drop("probes")
    )


def compute_prefix_products(queries: DataFrame, wide_members: DataFrame) -> DataFrame:
    """Compute weight products between each query item and its basket's members up to ``depth``, joining by block."""
    partners = wide_members.select(
        "basket",
        F.floor(F.col("position") / _BLOCK_SIZE).alias("block"),
        F.struct("item_id", "mass", "weight", "position").alias("partner"),
    )
    query_item = F.struct("item_id", "mass")
    partner_item = F.struct("partner.item_id", "partner.mass")
    first = F.least(query_item, partner_item)
    second = F.greatest(query_item, partner_item)
    return (
        repartition_for_fanout(queries, "item_id")
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), F.floor(F.col("depth") / _BLOCK_SIZE))),
        )
        .join(partners, ["basket", "block"])
        .filter(
            (F.col("partner.position") <= F.col("depth"))
            & (F.col("partner.item_id") != F.col("item_id"))
        )
        .select(
            first["item_id"].alias("item_a"),
            second["item_id"].alias("item_b"),
            first["mass"].alias("mass_a"),
            second["mass"].alias("mass_b"),
            (F.col("weight") * F.col("partner.weight")).alias("dot"),
        )
    )


def lookup_pair_products(pairs: DataFrame, wide_members: DataFrame) -> DataFrame:
    """Return each wide basket's contribution to ``dot`` for the distinct ``pairs``, joining on the rarer item first."""
    a_is_rarer = F.col("mass_a") <= F.col("mass_b")
    members = wide_members.select("basket", "item_id", "weight")
    return (
        pairs.select(
            *PAIR,
            F.when(a_is_rarer, F.col("item_a"))
            .otherwise(F.col("item_b"))
            .alias("rarer"),
            F.when(a_is_rarer, F.col("item_b"))
            .otherwise(F.col("item_a"))
            .alias("commoner"),
        )
        .join(members.toDF("basket", "rarer", "rarer_weight"), "rarer")
        .join(
            members.toDF("basket", "commoner", "commoner_weight"),
            ["basket", "commoner"],
        )
        .select(
            "basket",
            *PAIR,
            (F.col("rarer_weight") * F.col("commoner_weight")).alias("dot"),
        )
    )
