"""User segmentation and item category prediction based on the categories that users visit."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.numbers import rank_key
from clicktrail.operators.dimensions import with_category
from clicktrail.operators.ranking import top_k
from clicktrail.operators.requests import SCORE_DECIMALS
from clicktrail.operators.similarity import build_binary_matrix
from clicktrail.partitioning import prepare_skew_join_lookup
from clicktrail.sources.scratch import materialize


class Segments(NamedTuple):
    """``members``: each user's ``n_visits`` and ``segment``. ``centres``: each segment's mean category ``share``."""

    members: DataFrame
    centres: DataFrame


def segment_users(
    clean: DataFrame, catalog: DataFrame, n_segments: int = 8, seed: int = 0
) -> Segments:
    """Cluster users with k-means on their share of visits per category."""
    shares = materialize(
        with_category(clean, catalog)
        .groupBy("user_id", "category")
        .count()
        .withColumn("n_visits", F.sum("count").over(Window.partitionBy("user_id")))
        .select(
            "user_id",
            "n_visits",
            "category",
            (F.col("count") / F.col("n_visits")).alias("share"),
        )
    )
    categories = (
        shares.select("category")
        .distinct()
        .agg(F.sort_array(F.collect_list("category")))
        .scalar()
    )
    feature_array = F.transform(
        "categories",
        lambda name: F.coalesce(F.try_element_at("shares", name), F.lit(0.0)),
    )
    profiles = materialize(
        shares.groupBy("user_id", "n_visits")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("category", "share"))).alias(
                "shares"
            )
        )
        .withColumn("categories", categories)
        .select("user_id", "n_visits", feature_array.alias("features"))
    ).withColumn("features", array_to_vector("features"))

    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", F.lit(0))
    else:
        k_means = KMeans(
            k=n_segments, seed=seed, maxIter=30, tol=1e-3, predictionCol="segment"
        )
        assignments = k_means.fit(profiles).transform(profiles)
    members = materialize(assignments.select("user_id", "n_visits", "segment"))
    centres = (
        shares.join(members, "user_id")
        .groupBy("segment", "category")
        .agg(F.sum("share").alias("summed"))
        .join(members.groupBy("segment").agg(F.count("*").alias("n_users")), "segment")
        .select(
            "segment",
            "n_users",
            "category",
            (F.col("summed") / F.col("n_users")).alias("share"),
        )
    )
    return Segments(members, centres)


def predict_categories(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each visited item with its ``category`` and a leave-one-out ``predicted_category``.

    Each visitor contributes one vote, split across the categories of their other items. Items with no votes
    fall back to the most common category among the other visited items.
    """
    user_items = materialize(
        build_binary_matrix(clean).join(
            catalog.select("item_id", "category"), "item_id", "left"
        )
    )
    user_category_counts = prepare_skew_join_lookup(
        user_items.dropna(subset="category")
        .groupBy("user_id", F.col("category").alias("choice"))
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy("user_id")))
    )
    count_excluding_item = F.col("count") - F.col("category").eqNullSafe(
        F.col("choice")
    ).cast("int")
    total_excluding_item = F.col("total") - F.col("category").isNotNull().cast("int")
    votes = (
        user_items.join(user_category_counts, "user_id")
        .filter(count_excluding_item > 0)
        .groupBy("item_id", "choice")
        .agg(F.sum(count_excluding_item / total_excluding_item).alias("votes"))
    )

    items = user_items.select("item_id", "category").distinct()
    category_sizes = items.dropna().groupBy(F.col("category").alias("choice")).count()
    top_two_categories = top_k(category_sizes, [], [F.desc("count"), "choice"], 2).agg(
        F.collect_list(F.struct("choice", "count"))
    )
    fallbacks = (
        items.withColumn("commonest", top_two_categories.scalar())
        .select("item_id", "category", F.inline("commonest"))
        .filter(count_excluding_item > 0)
        .select(
            "item_id",
            "choice",
            F.lit(0.0).alias("votes"),
            count_excluding_item.alias("prevalence"),
        )
    )
    order = [rank_key("votes", SCORE_DECIMALS).desc(), F.desc("prevalence"), "choice"]
    predictions = top_k(
        votes.unionByName(fallbacks, allowMissingColumns=True), ["item_id"], order, 1
    )
    return items.join(
        predictions.select("item_id", F.col("choice").alias("predicted_category")),
        "item_id",
        "left",
    )
