"""Sparse user-item matrices and item-item cosine similarity.

A *matrix* has one row per ``user_id`` and ``item_id``. Without a ``weight`` column, every cell has weight 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.numbers import usable_weight
from clicktrail.operators.baskets import (
    MAX_NARROW,
    Baskets,
    top_k_neighbors,
    split_baskets,
)
from clicktrail.operators.overlaps import nearest
from clicktrail.operators.ranking import top_k
from clicktrail.operators.sessions import VISIT_ORDER
from clicktrail.operators.similarity_matrix import SimilarityMatrix
from clicktrail.session import run_concurrently
from clicktrail.sources.scratch import materialize

CELL_KEY_COLUMNS = ["user_id", "item_id"]

# Weighted cosine similarities have floating-point error, so they are rounded to this many decimal places for ranking.
WEIGHTED_DECIMALS = 12


def build_binary_matrix(visits: DataFrame) -> DataFrame:
    """Build an unweighted matrix of distinct user-item pairs."""
    return visits.select(*CELL_KEY_COLUMNS).distinct()


def build_weighted_matrix(visits: DataFrame) -> DataFrame:
    """Build a matrix weighted by the mean valid ``interaction``, defaulting to 1 if that column is missing."""
    interaction = (
        F.col("interaction").cast("double")
        if "interaction" in visits.columns
        else F.lit(1.0)
    )
    return (
        visits.groupBy(*CELL_KEY_COLUMNS)
        .agg(F.avg(usable_weight(interaction)).alias("weight"))
        .dropna(subset="weight")
    )


def build_recent_items_matrix(visits: DataFrame, max_items: int) -> DataFrame:
    """Build a matrix of each user's ``max_items`` most recently visited items."""
    last_visits = visits.groupBy(*CELL_KEY_COLUMNS).agg(
        F.max(F.struct(*VISIT_ORDER)).alias("last_visit")
    )
    return top_k(last_visits, ["user_id"], [F.desc("last_visit")], max_items).select(
        *CELL_KEY_COLUMNS
    )


def build_user_baskets(
    matrix: DataFrame, max_narrow: int = MAX_NARROW, strict: bool = False
) -> Baskets:
    """Group the positive cells of a materialized matrix into one basket per user, using ``split_baskets``."""
    if "weight" in matrix.columns:
        matrix = matrix.filter("weight > 0")
    return split_baskets(
        matrix.withColumnRenamed("user_id", "basket"), max_narrow, strict=strict
    )


def _get_rounding_decimals(matrix: DataFrame) -> int | None:
    return WEIGHTED_DECIMALS if "weight" in matrix.columns else None


def item_similarity(matrix: DataFrame) -> DataFrame:
    """Return each positive cosine ``similarity`` by ``item_id`` and ``neighbor_id``, with reverse and self pairs."""
    return SimilarityMatrix.of(build_user_baskets(materialize(matrix))).cells()


def find_nearest_items(matrix: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each item's nearest other items with positive similarity. ``dot`` counts shared users if unweighted."""
    neighbors = nearest(
        build_user_baskets(materialize(matrix)), top_n, _get_rounding_decimals(matrix)
    )
    return neighbors.select(
        "item_id", "neighbor_rank", "neighbor_id", "dot", "similarity"
    )


def pad_neighbors(similarity: DataFrame, matrix: DataFrame, top_n: int) -> DataFrame:
    """Pad each item's ``top_n`` nearest neighbors to match the top entries of its row in the dense similarity matrix.

    Unrelated items tie at 0 and ties are broken by lowest id, so only the ``top_n`` lowest ids can serve as padding.
    These and the item itself are added in the partition where the list was ranked, to avoid another shuffle.
    """

    def make_entry(neighbor: Column, value: float) -> Column:
        return F.struct(neighbor.alias("neighbor_id"), F.lit(value).alias("similarity"))

    has_positive_weight = (
        F.count_if(F.col("weight") > 0) > 0
        if "weight" in matrix.columns
        else F.lit(True)
    )
    items = materialize(
        matrix.groupBy("item_id").agg(has_positive_weight.alias("has_mass"))
    )
    lowest_ids = (
        items.orderBy("item_id").limit(top_n).agg(F.collect_list("item_id")).scalar()
    )
    neighbors = similarity.filter("item_id != neighbor_id").groupBy("item_id")
    neighbors = neighbors.agg(
        F.collect_list(F.struct("neighbor_id", "similarity")).alias("others")
    )
    self_entry = F.array_repeat(
        make_entry(F.col("item_id"), 1.0), F.col("has_mass").cast("int")
    )
    padding = F.transform(
        F.array_except("ids", "related.neighbor_id"),
        lambda neighbor: make_entry(neighbor, 0.0),
    )
    merged = (
        items.join(neighbors.hint("merge"), "item_id", "left")
        .withColumns(
            {
                "ids": lowest_ids,
                "related": F.coalesce(F.concat("others", self_entry), self_entry),
            }
        )
        .select("item_id", F.inline(F.concat("related", padding)))
    )
    ranked = top_k_neighbors(merged, top_n, _get_rounding_decimals(matrix))
    return ranked.select("item_id", "neighbor_rank", "neighbor_id", "similarity")


def padded_neighbors(matrix: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each item's ``top_n`` most similar items, including itself and zero-similarity items."""
    matrix = materialize(matrix)
    return pad_neighbors(
        nearest(build_user_baskets(matrix), top_n, _get_rounding_decimals(matrix)),
        matrix,
        top_n,
    )


def neighbor_drift(
    old_matrix: DataFrame, new_matrix: DataFrame, top_n: int = 10
) -> DataFrame:
    """Compare the old and new neighbor lists of every item in either matrix: lengths, overlap and top neighbors."""

    def build_neighbor_rows(matrix: DataFrame, version: str) -> DataFrame:
        matrix = materialize(matrix)
        neighbors = nearest(
            build_user_baskets(matrix), top_n, _get_rounding_decimals(matrix)
        )
        labeled = neighbors.select(
            "item_id", "neighbor_rank", F.col("neighbor_id").alias(version)
        )
        return labeled.unionByName(
            matrix.select("item_id").distinct(), allowMissingColumns=True
        )

    is_top_neighbor = F.col("neighbor_rank") == 1
    old_neighbors, new_neighbors = run_concurrently(
        old_matrix.sparkSession,
        lambda: build_neighbor_rows(old_matrix, "old"),
        lambda: build_neighbor_rows(new_matrix, "new"),
    )
    return (
        old_neighbors.unionByName(new_neighbors, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            F.count("old").cast("int").alias("n_old"),
            F.count("new").cast("int").alias("n_new"),
            F.size(
                F.array_intersect(F.collect_list("old"), F.collect_list("new"))
            ).alias("n_common"),
            F.min(F.when(is_top_neighbor, F.col("old"))).alias("old_top"),
            F.min(F.when(is_top_neighbor, F.col("new"))).alias("new_top"),
        )
    )
