"""Exact overlaps between the items of ``Baskets``: all pairs above a threshold, or each item's top k."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.numbers import rank_key
from clicktrail.operators.baskets import (
    PAIR,
    Baskets,
    cosine,
    top_k_neighbors,
    generate_item_pairs,
)
from clicktrail.operators.membership import WideBasketIndex
from clicktrail.operators.pair_blocks import compute_block_pairs
from clicktrail.operators.tiles import PARTNERS_PER_TILE
from clicktrail.operators.wide_baskets import (
    compute_prefix_products,
    lookup_pair_products,
    with_search_depth,
)
from clicktrail.operators.wide_neighbors import WideNeighborSearch
from clicktrail.sources.scratch import materialize


def _summed(*products: DataFrame) -> DataFrame:
    parts = (part.select(*PAIR, "dot") for part in products)
    return reduce(DataFrame.union, parts).groupBy(*PAIR).agg(F.sum("dot").alias("dot"))


def _compute_full_overlaps(
    narrow_products: DataFrame, wide_candidates: DataFrame, wide_members: DataFrame
) -> DataFrame:
    """Compute the full overlap of every pair that shares a narrow basket or appears in ``wide_candidates``."""
    candidates = materialize(
        _summed(narrow_products, wide_candidates.withColumn("dot", F.lit(0)))
    )
    return _summed(candidates, lookup_pair_products(candidates, wide_members))


def _with_masses(dots: DataFrame, masses: DataFrame) -> DataFrame:
    return dots.join(masses.toDF("item_a", "mass_a"), "item_a").join(
        masses.toDF("item_b", "mass_b"), "item_b"
    )


def compute_overlaps(
    baskets: Baskets,
    min_dot: float = 0,
    min_cosine: float = 0.0,
    narrow_dots: DataFrame | None = None,
) -> DataFrame:
    """Return every pair ``item_a < item_b`` that shares a basket and meets both thresholds, with masses and ``dot``.

    Without a threshold, the result contains every pair in each wide basket, so blocks distribute them across tasks.
    ``narrow_dots`` supplies precomputed partial dot products for the narrow baskets, skipping their pair generation.
    """
    wide_members = baskets.wide and baskets.wide.ordered
    if narrow_dots is None:
        narrow_products = generate_item_pairs(baskets.narrow())
    else:
        dots = narrow_dots.groupBy("item_a", "item_b").agg(F.sum("dot").alias("dot"))
        narrow_products = _with_masses(
            dots.filter(F.col("dot") >= (min_dot if wide_members is None else 0)),
            baskets.masses,
        )

    n_preceding = F.col("position") - 1
    if wide_members is None:
        pairs = _summed(narrow_products)
    elif not (min_dot or min_cosine):
        pairs = _summed(
            narrow_products,
            compute_prefix_products(
                wide_members.withColumn("depth", n_preceding), wide_members
            ),
        )
    else:
        eligible = wide_members.filter(F.col("rest") >= min_dot)
        probes = with_search_depth(
            eligible, wide_members, lambda bound, _: bound >= min_cosine
        )
        candidates = compute_prefix_products(
            probes.withColumn("depth", F.least("depth", n_preceding)), eligible
        )
        pairs = _compute_full_overlaps(narrow_products, candidates, wide_members)
    return pairs.filter((F.col("dot") >= min_dot) & (cosine() >= min_cosine))


def find_pair_occurrences(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return one row per pair and ``basket`` containing it. ``pairs`` is a result of ``compute_overlaps``."""
    matches = (
        generate_item_pairs(baskets.narrow())
        .join(pairs, ["item_a", "item_b"], "left_semi")
        .select("basket", *PAIR)
    )
    return (
        matches
        if baskets.wide is None
        else matches.union(
            lookup_pair_products(pairs, baskets.wide.members).drop("dot")
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as rows of ``item_id``, ``neighbor_id``, ``dot`` and ``similarity``."""
    is_forward = F.col("forward")
    return (
        pairs.withColumn("similarity", cosine())
        .withColumn("forward", F.explode(F.lit([True, False])))
        .select(
            F.when(is_forward, F.col("item_a"))
            .otherwise(F.col("item_b"))
            .alias("item_id"),
            F.when(is_forward, F.col("item_b"))
            .otherwise(F.col("item_a"))
            .alias("neighbor_id"),
            "dot",
            "similarity",
        )
    )


def _aggregate_narrow_pairs(
    members: DataFrame, wide_index: WideBasketIndex | None, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the pairs that share a narrow basket. ``members`` must include the ``wide_index.outlines()`` columns.

    ``dot`` covers the narrow baskets and the first wide chunk; ``shares_wide`` flags whether that chunk contributed.
    ``slack`` is an upper bound on the far chunks' contribution, or null if they cannot contribute.
    """
    pairs = generate_item_pairs(members).groupBy(*PAIR)
    if wide_index is None:
        default_cols = {"shares_wide": F.lit(False), "slack": F.lit(None)}
        return pairs.agg(F.sum("dot").alias("dot"), *extra_aggs).withColumns(
            default_cols
        )
    first_chunk_dot = wide_index.chunk_dot(F.max)
    return pairs.agg(
        (F.sum("dot") + F.coalesce(first_chunk_dot, F.lit(0))).alias("dot"),
        first_chunk_dot.isNotNull().alias("shares_wide"),
        (
            F.max(wide_index.far_bound()) if wide_index.has_far_chunks else F.lit(None)
        ).alias("slack"),
        *extra_aggs,
    )


def _add_remaining_chunk_overlaps(
    pairs: DataFrame, wide_index: WideBasketIndex
) -> DataFrame:
    enriched = wide_index.with_wide_dot(
        pairs.select(*PAIR, "dot", "shares_wide"), first_chunk=1
    )
    return enriched.select(
        *PAIR,
        (F.col("dot") + F.coalesce("wide_dot", F.lit(0))).alias("dot"),
        (F.col("shares_wide") | F.col("wide_dot").isNotNull()).alias("shares_wide"),
    )


def _aggregate_hot_pairs(baskets: Baskets) -> DataFrame:
    """Apply ``_aggregate_narrow_pairs`` to pairs of hot items. There are few, so they are pre-aggregated map-side."""
    hot_baskets = replace(
        baskets, narrow_members=baskets.narrow_members.join(baskets.hot, "item_id")
    )
    members = hot_baskets.narrow(
        *(hot_baskets.wide.outlines() if hot_baskets.wide else ())
    )
    if "is_wide" not in members.columns:
        return _aggregate_narrow_pairs(members, hot_baskets.wide)
    wide_flags = F.bool_and("is_wide_a").alias("all_wide"), F.bool_or(
        "is_wide_a"
    ).alias("any_wide")
    pairs = _aggregate_narrow_pairs(members, hot_baskets.wide, *wide_flags).filter(
        ~F.col("all_wide")
    )
    return pairs.withColumn("shares_wide", F.expr("shares_wide OR any_wide")).drop(
        "all_wide", "any_wide"
    )


def compute_narrow_overlaps(baskets: Baskets) -> DataFrame:
    """Return every pair that shares a narrow basket, with its ``dot`` over all baskets and a ``shares_wide`` flag."""
    baskets = baskets.with_few_wide()
    wide_index = baskets.wide
    has_far_chunks = wide_index is not None and wide_index.has_far_chunks
    slack = wide_index.far_bound() if has_far_chunks else F.lit(None)
    pairs = compute_block_pairs(baskets).select(
        *PAIR, "dot", "shares_wide", slack.alias("slack")
    )
    if baskets.hot is not None:
        pairs = pairs.unionByName(_aggregate_hot_pairs(baskets))
    complete_pairs = pairs.filter(F.col("slack").isNull()).drop("slack")
    if has_far_chunks:
        return complete_pairs.unionByName(
            _add_remaining_chunk_overlaps(
                pairs.filter(F.col("slack").isNotNull()), wide_index
            )
        )
    return complete_pairs


def _find_narrow_candidates(
    baskets: Baskets, k: int, decimals: int | None
) -> DataFrame:
    """Return top-``k`` candidates that share a narrow basket, ignoring far chunks, in ``symmetrize_pairs`` format."""
    id_cols = F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id")
    candidates = compute_block_pairs(baskets, k, decimals).select(
        *id_cols, "dot", cosine().alias("similarity")
    )
    return (
        candidates
        if baskets.hot is None
        else candidates.unionByName(symmetrize_pairs(_aggregate_hot_pairs(baskets)))
    )


def _find_remaining_chunk_candidates(
    baskets: Baskets, thresholds: DataFrame, decimals: int | None
) -> DataFrame:
    """Return symmetrized pairs, with full overlaps, that the far chunks could raise to a neighbor list's ``last_key``.

    The threshold is attached to each item before pair generation, so the upper bound prunes pairs before any join.
    """
    wide_index = baskets.wide
    threshold = F.min(
        F.least(*(F.coalesce(f"last_key_{side}", F.lit(0)) for side in "ab"))
    ).alias("bar")
    pairs = _aggregate_narrow_pairs(
        baskets.narrow(*wide_index.outlines(), thresholds), wide_index, threshold
    )
    may_qualify = rank_key(cosine(F.col("dot") + F.col("slack")), decimals) >= F.col(
        "bar"
    )
    return symmetrize_pairs(
        _add_remaining_chunk_overlaps(pairs.filter(may_qualify), wide_index)
    )


def nearest(
    baskets: Baskets,
    k: int,
    decimals: int | None = None,
    block_size: int = PARTNERS_PER_TILE,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbors among co-occurring items, as ranked by ``top_k_neighbors``."""
    neighbors = top_k_neighbors(
        _find_narrow_candidates(baskets, k, decimals), k, decimals
    )
    if baskets.wide is None:
        return neighbors
    search = WideNeighborSearch(baskets.wide, k, decimals, max(block_size, k + 1))
    neighbors = search.with_leading_partners(neighbors)
    if baskets.wide.has_far_chunks:
        neighbors = materialize(neighbors)
        candidates = _find_remaining_chunk_candidates(
            baskets, search.last_entries(neighbors).drop("last_id"), decimals
        )
        neighbors = search.merged(neighbors, top_k_neighbors(candidates, k, decimals))
    return search.with_deep_partners(neighbors)
