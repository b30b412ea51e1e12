"""Queries that generate recommendations for each request or user."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.text import join_ids
from clicktrail.jobs import recommending
from clicktrail.models import hybrid, neighborhood
from clicktrail.models.attribute import AttributeModel
from clicktrail.models.popularity import fill_with_popular
from clicktrail.models.similar_sessions import by_similar_sessions
from clicktrail.operators.sessions import session_sequences, transition_counts
from clicktrail.operators.similarity import (
    find_nearest_items,
    padded_neighbors,
    build_binary_matrix,
)
from clicktrail.plans.inputs import Inputs
from clicktrail.session import run_concurrently
from clicktrail.sources.scratch import scratch_path

SERVED_LENGTHS = (5, 10, 20)


def recommend_by_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five items per request, ranked by the attribute values shared with its seed items."""
    data = Inputs(spark, sf_dir)
    return recommending.recommend_by_attributes(data.visits, data.items, data.requests)


def recommend_hybrid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten items per request from its seed items' neighbours, weighting all visits equally."""
    data = Inputs(spark, sf_dir)
    return recommending.recommend_hybrid(data.visits, data.items, data.requests)


def recommend_hybrid_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten items per request from its seed items' neighbours, weighting visits by interaction."""
    data = Inputs(spark, sf_dir)
    return recommending.recommend_hybrid(
        data.visits, data.items, data.requests, weighted=True
    )


def recommend_from_raw_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend items per request with attribute and weighted hybrid models trained on raw, unsessionized visits."""
    data = Inputs(spark, sf_dir)
    top_n_by_model = {
        name: recommending.default_top_n(name)
        for name in ("attribute", "weighted_hybrid")
    }
    recs = recommending.train_and_recommend(
        top_n_by_model, data.visits, data.items, data.requests, clean=False
    )
    combined = recommending.union_by_model(
        {"attribute": recs["attribute"], "hybrid": recs["weighted_hybrid"]}
    )
    return combined.select(
        "query_id", "model_name", join_ids("recommended").alias("recommended")
    )


def serve_stored_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save both main models once, then serve 5, 10 and 20 items per request from the saved copies."""
    data = Inputs(spark, sf_dir)
    models_dir = scratch_path(spark, "served_models")
    clean, catalog = recommending.prepare_training_tables(data.visits, data.items)

    def train_and_serve(name: str) -> tuple[str, DataFrame]:
        recommending.train_model(name, clean, catalog, max(SERVED_LENGTHS)).save(
            f"{models_dir}/{name}"
        )
        return name, recommending.serve_stored_model(
            f"{models_dir}/{name}", data.requests, SERVED_LENGTHS
        )

    recs = run_concurrently(
        spark, *(partial(train_and_serve, name) for name in recommending.MAIN_MODELS)
    )
    combined = recommending.union_by_model(dict(recs))
    return combined.select(
        "query_id", "model_name", "top_n", join_ids("recommended").alias("recommended")
    )


def request_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each request's preference profile: a weight for every attribute label of its seed items."""
    data = Inputs(spark, sf_dir)
    return AttributeModel.train(data.clean, data.catalog).profiles(data.requests)


def content_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's seed item labels that appear in the combined label matrix, in seed order."""
    data = Inputs(spark, sf_dir)
    return AttributeModel.train(data.clean, data.catalog).content_candidates(
        data.requests
    )


def collaborative_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all candidate neighbours per request, each with the seed item that generated it."""
    data = Inputs(spark, sf_dir)
    return hybrid.collaborative_candidates(
        data.requests, padded_neighbors(build_binary_matrix(data.clean))
    )


def recommend_blended(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten items per request: three from the attribute model, then its seed items' neighbours."""
    data = Inputs(spark, sf_dir)
    clean, catalog = recommending.prepare_training_tables(data.visits, data.items)
    recs = recommending.recommend_with_models(
        {"attribute": 3, "hybrid": 10}, clean, catalog, data.requests
    )
    return hybrid.blend(recs["attribute"], recs["hybrid"])


def recommend_summed_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five items per request, summing similarity over all seeds so that the first does not dominate."""
    data = Inputs(spark, sf_dir)
    seeds = data.requests.select(
        "query_id", F.explode(F.array_distinct("item_ids")).alias("item_id")
    )
    neighbors = find_nearest_items(build_binary_matrix(data.clean)).join(
        data.catalog.select("item_id"), "item_id"
    )
    return neighborhood.recommend_by_summed_similarity(
        seeds, "query_id", neighbors, data.catalog
    )


def recommend_for_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five unseen items per user based on their full history and write the results to a table."""
    data = Inputs(spark, sf_dir)
    return recommending.write_user_recommendations(
        data.visits, data.items, scratch_path(spark, "user_lists")
    )


def recommend_with_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five catalog items per request with the hybrid model.

    Remaining slots are filled with items popular in the user's country, then with globally popular items.
    """
    data = Inputs(spark, sf_dir)
    clean, catalog = recommending.prepare_training_tables(data.visits, data.items)
    model_recs = hybrid.HybridModel.train(clean, catalog).recommend(data.requests)
    return fill_with_popular(
        data.requests, model_recs, clean, catalog, data.directory, top_n=5
    )


def recommend_next_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the five items with the highest transition probability from each request's latest item."""
    data = Inputs(spark, sf_dir)
    return neighborhood.recommend_by_next_item(
        data.requests, transition_counts(data.clean), data.catalog
    )


def recommend_by_similar_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five items per request from the most similar recent sessions."""
    data = Inputs(spark, sf_dir)
    return by_similar_sessions(data.requests, session_sequences(data.clean))
