"""Queries that sessionize the visit log, then summarize and export the sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.text import join_ids
from clicktrail.jobs.analysis import write_clean_visits
from clicktrail.jobs.incremental import SessionStore
from clicktrail.operators.dimensions import ATTRIBUTES, enrich_visits
from clicktrail.operators.sessions import (
    SESSION,
    received_before,
    session_sequences,
    sessionize,
    with_event_time,
)
from clicktrail.plans.inputs import LAST_BATCH_START, TRAINING_END, Inputs
from clicktrail.sources.exports import (
    read_session_csv,
    write_session_csv,
    write_session_lines,
)
from clicktrail.sources.scratch import scratch_path


def clean_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the cleaned visits table used for analysis and training."""
    persisted_visits = write_clean_visits(
        Inputs(spark, sf_dir).visits, scratch_path(spark, "clean_visits")
    )
    return persisted_visits.select("event_seq", *SESSION, "item_id", "pos", "ts")


def sessionize_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all complete visits, including duplicates, with the session ID and gap since the previous visit."""
    visits = with_event_time(sessionize(Inputs(spark, sf_dir).visits))
    return visits.select(
        "event_seq",
        "user_id",
        "item_id",
        "ts",
        "gap_seconds",
        "new_session",
        "session_id",
    )


def session_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cleaned session's length, start and end times, entry and exit items, and item sequence."""
    return session_sequences(Inputs(spark, sf_dir).clean).select(
        *SESSION,
        F.size("item_ids").cast("long").alias("n_visits"),
        "start_ts",
        "end_ts",
        F.element_at("item_ids", 1).alias("entry_item"),
        F.element_at("item_ids", -1).alias("exit_item"),
        join_ids("item_ids").alias("item_list"),
    )


def enriched_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich cleaned visits with item attributes and user country."""
    inputs = Inputs(spark, sf_dir)
    return enrich_visits(inputs.clean, inputs.catalog, inputs.directory).select(
        "event_seq",
        "user_id",
        "item_id",
        *ATTRIBUTES,
        "country",
        "item_listed",
        "user_listed",
    )


def export_session_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and return one text line per cleaned session, with its items and target separated by a tab."""
    return write_session_lines(
        session_sequences(Inputs(spark, sf_dir).clean),
        scratch_path(spark, "session_lines"),
    )


def export_evaluation_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export cleaned sessions in the evaluation CSV format and read them back."""
    path = scratch_path(spark, "session_csv")
    write_session_csv(session_sequences(Inputs(spark, sf_dir).clean), path)
    return read_session_csv(spark, path)


def incremental_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the log in three batches and return each stored session with the batch that last changed it."""
    visits = Inputs(spark, sf_dir).visits
    in_first_batch = received_before(TRAINING_END)
    before_last_batch = received_before(LAST_BATCH_START)
    store = SessionStore(spark, scratch_path(spark, "session_store"))
    for batch_id, batch_filter in enumerate(
        (in_first_batch, ~in_first_batch & before_last_batch, ~before_last_batch),
        start=1,
    ):
        store.apply(batch_id, visits.filter(batch_filter))
    return store.sessions().select(
        "user_id", "start_ts", join_ids("item_ids").alias("item_list"), "since_batch"
    )
