"""Item embeddings from session sequences, computed by propagating random projections (Chen et al., FastRP, 2019).

Unlike MLlib's Word2Vec, which holds all item vectors on one machine, this keeps them in a distributed DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.vectors import dot, weighted_sum
from clicktrail.operators.sessions import transition_counts
from clicktrail.operators.statistics import item_visit_counts
from clicktrail.partitioning import prepare_skew_join_lookup
from clicktrail.sources.scratch import materialize


def _l2_normalize(vectors: DataFrame) -> DataFrame:
    normalized = F.transform(
        "embedding", lambda value: (value / F.col("length")).cast("float")
    )
    vectors_with_norm = vectors.withColumn(
        "length", F.sqrt(dot("embedding", "embedding"))
    )
    return vectors_with_norm.select("item_id", normalized.alias("embedding"))


def item_embeddings(
    clean_visits: DataFrame, dimensions: int = 32, n_iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``n_sessions`` and an L2-normalized ``embedding`` for each item in the stored ``clean_visits``.

    Vectors are initialized pseudo-randomly. Each iteration replaces an item's vector with the normalized weighted
    sum of its own vector and those of the items visited immediately before or after it. Popular items are
    down-weighted to keep the embeddings from collapsing together.
    """
    items = materialize(
        item_visit_counts(clean_visits).withColumnRenamed("visit_count", "n_sessions")
    )
    symmetric_pairs = F.array(
        F.struct("item_id", F.col("next_id").alias("context_id")),
        F.struct(
            F.col("next_id").alias("item_id"), F.col("item_id").alias("context_id")
        ),
    )
    weighted_edges = materialize(
        transition_counts(clean_visits)
        .select(F.inline(symmetric_pairs), "n")
        .union(items.select("item_id", "item_id", F.lit(1)))
        .join(items.withColumnRenamed("item_id", "context_id"), "context_id")
        .select(
            "item_id", "context_id", (F.col("n") / F.sqrt("n_sessions")).alias("weight")
        )
    )
    dim_indices = F.sequence(F.lit(1), F.lit(dimensions))
    random_vector = F.transform(
        dim_indices, lambda dim: F.xxhash64("item_id", dim, F.lit(seed)) / 2.0**63
    )
    vectors = items.select(
        "item_id", random_vector.cast("array<float>").alias("embedding")
    )
    for _ in range(n_iterations):
        weighted_sums = (
            weighted_edges.join(
                vectors.withColumnRenamed("item_id", "context_id"), "context_id"
            )
            .groupBy("item_id")
            .agg(weighted_sum("embedding", "weight", dimensions).alias("embedding"))
        )
        vectors = prepare_skew_join_lookup(_l2_normalize(weighted_sums))
    return items.join(vectors, "item_id")
