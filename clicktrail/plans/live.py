"""Queries that backfill a streaming job from the stored logs and return its final output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.text import join_ids
from clicktrail.functions.times import WEEK
from clicktrail.models.factors import FactorModel
from clicktrail.models.hybrid import HybridModel
from clicktrail.operators.sessions import (
    VISIT,
    clean_visits,
    filter_complete_visits,
    received_before,
)
from clicktrail.operators.similarity import build_binary_matrix
from clicktrail.plans.inputs import TRAINING_END, Inputs
from clicktrail.sources.scratch import materialize, scratch_path
from clicktrail.sources.tables import table_path
from clicktrail.streaming.boards import StreamingTopItems
from clicktrail.streaming.factors import StreamingFactors
from clicktrail.streaming.feeds import Feed, request_feed, visit_feed
from clicktrail.streaming.hit_rate import StreamingHitRate
from clicktrail.streaming.ingest import StreamingUserItemMatrix, VisitIngest
from clicktrail.streaming.serving import (
    StreamingRecommendations,
    StreamingSessionRecommendations,
)
from clicktrail.streaming.sessions import StreamingExitCounts, StreamingSessions

# Arrival-time span of one micro-batch, regardless of dataset size: LOG_PERIOD for the full log and
# LIVE_PERIOD for the shorter range after the training cutoff.
LOG_PERIOD = 4 * WEEK
LIVE_PERIOD = 2 * WEEK


def _visits(sf_dir: str) -> Feed:
    return visit_feed(table_path(sf_dir, "visits"))


def _visits_after_training(sf_dir: str) -> Feed:
    return replace(_visits(sf_dir), since_ts=TRAINING_END)


def _open_request_feed(sf_dir: str) -> Feed:
    return request_feed(table_path(sf_dir, "rec_requests"))


def _train_model_before_cutoff(spark: SparkSession, sf_dir: str) -> HybridModel:
    data = Inputs(spark, sf_dir)
    return HybridModel.train(
        clean_visits(data.visits.filter(received_before(TRAINING_END))), data.catalog
    )


def stream_ingest_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest visits with their visit date, dropping duplicate, incomplete and very late rows."""
    job = VisitIngest(
        spark,
        scratch_path(spark, "ingest"),
        max_writers=spark.sparkContext.defaultParallelism,
    )
    return job.backfill(_visits(sf_dir), period=LOG_PERIOD).select(*VISIT, "visit_date")


def stream_clean_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the visit stream, emitting each cleaned session once it closes."""
    sessions = StreamingSessions(spark, scratch_path(spark, "live_sessions")).backfill(
        _visits(sf_dir), period=LOG_PERIOD
    )
    return sessions.select(
        "user_id",
        "start_ts",
        "end_ts",
        F.size("item_ids").cast("long").alias("n_visits"),
        join_ids("item_ids").alias("item_list"),
    )


def stream_exit_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily session exits by the category of the last item."""
    job = StreamingExitCounts(
        spark, scratch_path(spark, "live_exits"), Inputs(spark, sf_dir).catalog
    )
    return job.backfill(_visits(sf_dir), period=LOG_PERIOD)


def stream_top_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's top item by distinct users in 24-hour windows that slide every 6 hours."""
    job = StreamingTopItems(
        spark, scratch_path(spark, "live_board"), Inputs(spark, sf_dir).catalog
    )
    return job.backfill(_visits(sf_dir), period=LOG_PERIOD)


def stream_user_item_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the visit count, last visit time and mean interaction for each user-item pair."""
    return StreamingUserItemMatrix(spark, scratch_path(spark, "live_matrix")).backfill(
        _visits(sf_dir), period=LOG_PERIOD
    )


def stream_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve one recommendation list per request from a saved hybrid model."""
    data = Inputs(spark, sf_dir)
    job_dir = scratch_path(spark, "live_answers")
    HybridModel.train(data.clean, data.catalog).save(f"{job_dir}/model")
    job = StreamingRecommendations(
        spark, job_dir, HybridModel.load(spark, f"{job_dir}/model")
    )
    return job.backfill(_open_request_feed(sf_dir), period=LOG_PERIOD).withColumn(
        "recommended", join_ids("recommended")
    )


def stream_current_session_recommendations(
    spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Return each user's latest session since the training cutoff, with up-to-date recommendations."""
    job = StreamingSessionRecommendations(
        spark,
        scratch_path(spark, "live_users"),
        _train_model_before_cutoff(spark, sf_dir),
    )
    return job.backfill(_visits_after_training(sf_dir), period=LIVE_PERIOD).select(
        "user_id",
        "start_ts",
        join_ids("item_ids").alias("seeds"),
        join_ids("recommended").alias("recommended"),
    )


def stream_online_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily share of requests followed by a visit to a recommended item within 30 minutes."""
    model = _train_model_before_cutoff(spark, sf_dir)
    job = StreamingHitRate(
        spark, scratch_path(spark, "live_hits"), model, since_ts=TRAINING_END
    )
    return job.backfill(_open_request_feed(sf_dir), _visits(sf_dir), period=LOG_PERIOD)


def stream_factor_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the trained model with visits since the training cutoff and return all user and item factors."""
    training_visits = Inputs(spark, sf_dir).visits.filter(received_before(TRAINING_END))
    matrix = materialize(build_binary_matrix(filter_complete_visits(training_visits)))
    job = StreamingFactors(
        spark, scratch_path(spark, "live_factors"), FactorModel.train(matrix), matrix
    )
    return job.backfill(_visits_after_training(sf_dir), period=LIVE_PERIOD)
