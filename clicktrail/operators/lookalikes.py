"""Similar items and similar users at a cost that grows in step with the matrix.

Both searches put each user's items in order of rarity, since a rare item says most about whoever visits it.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.baskets import (
    HOT_BASKETS,
    PAIR,
    Baskets,
    cosine,
    top_k_neighbors,
    generate_item_pairs,
)
from clicktrail.operators.overlaps import symmetrize_pairs
from clicktrail.operators.pair_blocks import compute_block_pairs
from clicktrail.operators.ranking import rank_within, top_k
from clicktrail.partitioning import prepare_skew_join_lookup, repartition_for_fanout
from clicktrail.sources.scratch import materialize, materialize_all

_USERS_PER_BLOCK = 256
_STRETCH_ITEMS = 64

# Users with up to so many items meet on pairs of them.
_MAX_PAIRED_SIZE = 32

# Keeps a bound that holds with equality from failing by a rounding error.
_SLACK = 1e-9


def _rank_by_rarity(matrix: DataFrame) -> DataFrame:
    """Add each item's number of users, ``mass``, and its ``position`` among the user's items, rarest first."""
    masses = prepare_skew_join_lookup(
        matrix.groupBy("item_id").agg(F.count("*").alias("mass"))
    )
    return rank_within(
        matrix.join(masses, "item_id"), ["user_id"], ["mass", "item_id"], "position"
    )


def _meet(one, other, rarest: int, nearby: int):
    """Whether two places of a stretch are compared, for columns and arrays alike. Borrowed places are negative."""

    def reaches(later, earlier):
        return (
            (earlier > 0)
            & (later > earlier)
            & ((earlier <= rarest) | (later - earlier <= nearby))
        )

    return (
        reaches(one, other)
        | reaches(one, -other)
        | reaches(other, one)
        | reaches(other, -one)
    )


def _find_candidate_items(
    cells: DataFrame, k: int, rarest: int, nearby: int
) -> DataFrame:
    """Each item's best ``k`` by the users within whom they meet.

    A user's items are cut into stretches of bounded length, each of which borrows the earlier items that it meets.
    """
    cells = cells.filter(F.col("user_id").isNotNull())
    cells = cells.withColumn("stretch", F.expr(f"(position - 1) div {_STRETCH_ITEMS}"))
    before = F.col("stretch") * _STRETCH_ITEMS
    borrowed = F.array_union(
        F.sequence(F.lit(1), F.least(before, F.lit(rarest))),
        F.sequence(F.greatest(before + 1 - nearby, F.lit(1)), before),
    )
    openers = cells.filter((F.col("stretch") > 0) & (F.col("position") == before + 1))
    loans = openers.select("user_id", "stretch", F.explode(borrowed).alias("position"))
    loans = loans.filter(F.col("position") <= before).join(
        cells.drop("stretch"), ["user_id", "position"]
    )
    members = cells.withColumn("place", F.col("position")).unionByName(
        loans.withColumn("place", -F.col("position"))
    )
    members = materialize(
        members.select(
            F.xxhash64("user_id", "stretch").alias("basket"), "item_id", "mass", "place"
        )
    )
    masses = members.select("item_id", "mass").distinct()
    members = members.withColumn("weight", F.lit(1))
    sizes, hot = materialize_all(
        members.groupBy("basket").agg(F.count("*").alias("size")),
        masses.filter(F.col("mass") > HOT_BASKETS),
    )
    stretches = Baskets(masses, members, None, sizes, hot.drop("mass"), weighted=False)

    meet = partial(_meet, rarest=rarest, nearby=nearby)
    ends = F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id")
    met = compute_block_pairs(stretches, k, meet=meet).select(
        *ends, "dot", cosine().alias("similarity")
    )
    hot_pairs = generate_item_pairs(
        repartition_for_fanout(members.filter(F.col("mass") > HOT_BASKETS), "basket")
    )
    hot_pairs = (
        hot_pairs.filter(meet(F.col("place_a"), F.col("place_b")))
        .groupBy(*PAIR)
        .agg(F.count("*").alias("dot"))
    )
    return top_k_neighbors(met.unionByName(symmetrize_pairs(hot_pairs)), k)


def approximate_neighbors(
    matrix: DataFrame,
    top_n: int = 10,
    rarest: int = 8,
    nearby: int = 4,
    sketch_size: int = 512,
) -> DataFrame:
    """Nearly the ``top_n`` most similar other items of each item, with an estimate of the cosine.

    Within a user, an item meets only the ``rarest`` items, which gain most from one shared user, and the
    ``nearby`` ones next to it in popularity. The best of these are then measured on bottom-k sketches of the
    two audiences, which is exact for audiences of up to ``sketch_size`` users.
    """
    cells = _rank_by_rarity(materialize(matrix)).select(
        "user_id", "position", "item_id", "mass"
    )
    sketches = materialize(
        top_k(
            cells.withColumn("hash", F.xxhash64("user_id")),
            ["item_id"],
            ["hash"],
            sketch_size,
        )
        .groupBy("item_id", "mass")
        .agg(F.collect_list("hash"))
    )
    sampled_share = F.least(sketch_size / F.greatest("mass_a", "mass_b"), F.lit(1.0))
    sampled_users = F.size(F.array_intersect("sketch_a", "sketch_b"))
    shared = F.least(
        F.greatest(sampled_users / sampled_share, "dot"), "mass_a", "mass_b"
    )
    measured = (
        _find_candidate_items(cells, 2 * top_n, rarest, nearby)
        .join(sketches.toDF("item_id", "mass_a", "sketch_a"), "item_id")
        .join(sketches.toDF("neighbor_id", "mass_b", "sketch_b"), "neighbor_id")
        .withColumn("dot", shared)
        .select("item_id", "neighbor_id", cosine().alias("similarity"))
    )
    return top_k_neighbors(measured, top_n).select(
        "item_id", "neighbor_rank", "neighbor_id", "similarity"
    )


def _build_prefix_signatures(
    cells: DataFrame, paired: Column, single: Column, common: Column
) -> DataFrame:
    """The ``signature`` of each item, or pair of items, that can be the rarest of ``common`` shared ones.

    ``room`` is how many items a user can share at most with someone whom they first meet under it.
    """
    user = ["user_id", "size"]
    singles = cells.filter(single).select(
        *user, F.xxhash64("item_id").alias("signature"), F.col("left").alias("room")
    )
    leading = cells.filter(paired & (F.col("left") + 1 >= common))
    pairs = (
        leading.join(
            leading.select("user_id", F.struct("position", "item_id").alias("rarer")),
            "user_id",
        )
        .filter(F.col("rarer.position") < F.col("position"))
        .select(*user, F.xxhash64("rarer.item_id", "item_id"), F.col("left") + 1)
    )
    return singles.union(pairs).filter(F.col("room") >= common)


def find_candidate_user_pairs(
    sets: DataFrame, min_jaccard: float, min_items: int
) -> DataFrame:
    """Pairs ``user_id``, ``other_id`` with ``both_sizes`` that include all similar ones, from cells with ``size``.

    Two similar users share an item among the rarest of both (Xiao et al., PPJoin, 2008), and a second one soon after
    (Wang, Li and Feng, 2012). Short histories, whose rarest item may well be popular, must agree on both.
    """
    cells = materialize(
        _rank_by_rarity(sets).withColumn("left", F.col("size") - F.col("position") + 1)
    )
    # Two users need this share of their summed sizes in common.
    size = F.col("size")
    needed = min_jaccard / (1 + min_jaccard) - _SLACK
    short = _MAX_PAIRED_SIZE if 2 * needed * min_items > 1 else 0

    as_smaller = materialize(
        _build_prefix_signatures(cells, size <= short, size > short, 2 * needed * size)
    )
    may_match_short = size <= short / min_jaccard + _SLACK
    as_larger = _build_prefix_signatures(
        cells, may_match_short, size > short, (1 + min_jaccard) * needed * size
    )
    blocks = prepare_skew_join_lookup(
        as_smaller.groupBy("signature").agg(
            F.ceil(F.count("*") / _USERS_PER_BLOCK).alias("blocks")
        )
    )
    user = F.struct("size", "user_id", "room")
    smaller = as_smaller.join(blocks, "signature").select(
        "signature",
        F.pmod(F.xxhash64("user_id"), "blocks").alias("block"),
        user.alias("small"),
    )
    larger = as_larger.join(blocks, "signature").select(
        "signature",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        user.alias("large"),
    )
    both_sizes = F.col("small.size") + F.col("large.size")
    return (
        larger.join(smaller, ["signature", "block"])
        .filter(
            (F.col("small") < F.col("large"))
            & (F.least("small.room", "large.room") >= needed * both_sizes)
        )
        .select(
            "small.user_id",
            F.col("large.user_id").alias("other_id"),
            both_sizes.alias("both_sizes"),
        )
        .distinct()
    )


def find_similar_users(
    matrix: DataFrame, min_jaccard: float = 0.5, min_items: int = 5
) -> DataFrame:
    """All pairs ``user_a < user_b`` of users with ``min_items`` whose item sets reach ``min_jaccard``.

    Users with the same items, told by a 128-bit hash, are searched as one. No pair is missed.
    """
    matrix = materialize(matrix)
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "item_id")).alias(f"hash_{seed}")
        for seed in (0, 1)
    )
    users = (
        matrix.groupBy("user_id")
        .agg(F.count("*").alias("size"), *hashes)
        .filter(F.col("size") >= min_items)
    )
    same_items = ["size", "hash_0", "hash_1"]
    firsts = prepare_skew_join_lookup(
        users.groupBy(*same_items).agg(F.min("user_id").alias("first_id"))
    )
    users = materialize(
        users.join(firsts, same_items).select("first_id", "user_id", "size")
    )
    firsts = users.filter("user_id = first_id").select("user_id", "size")

    similar = (
        find_candidate_user_pairs(
            matrix.join(firsts, "user_id"), min_jaccard, min_items
        )
        .join(matrix, "user_id")
        .join(matrix.withColumnRenamed("user_id", "other_id"), ["other_id", "item_id"])
        .groupBy("user_id", "other_id", "both_sizes")
        .agg(F.count("*").alias("shared_items"))
        .selectExpr(
            "user_id",
            "other_id",
            "shared_items",
            "shared_items / (both_sizes - shared_items) AS jaccard",
        )
        .filter(F.col("jaccard") >= min_jaccard)
        .union(firsts.select("user_id", "user_id", "size", F.lit(1.0)))
    )
    members = users.select("first_id", "user_id")
    return (
        similar.join(members.toDF("user_id", "one"), "user_id")
        .join(members.toDF("other_id", "other"), "other_id")
        .filter("user_id != other_id OR one < other")
        .selectExpr(
            "least(one, other) AS user_a",
            "greatest(one, other) AS user_b",
            "shared_items",
            "jaccard",
        )
    )
