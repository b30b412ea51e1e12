"""Queries that ingest uploaded CSV files from the raw lines in the ``upload_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from clicktrail.jobs import loading
from clicktrail.jobs.evaluation import evaluate_both_models
from clicktrail.plans.inputs import Inputs
from clicktrail.sources.scratch import scratch_path


def load_event_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse event files into typed rows, quarantining invalid lines with a rejection reason."""
    events = loading.load_events(
        Inputs(spark, sf_dir).delivered("events"), scratch_path(spark, "events")
    )
    return events.select("file_name", "user_id", "item_id", "ts", "interaction")


def load_item_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and deduplicate each file's items, excluding IDs with conflicting rows."""
    return loading.load_items(
        Inputs(spark, sf_dir).delivered("items"), scratch_path(spark, "items")
    )


def load_user_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and deduplicate each file's users, excluding IDs with conflicting countries."""
    return loading.load_users(
        Inputs(spark, sf_dir).delivered("users"), scratch_path(spark, "users")
    )


def load_session_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the uploaded test sessions with all fields as strings."""
    return loading.load_sessions(
        Inputs(spark, sf_dir).delivered("sessions"), scratch_path(spark, "sessions")
    )


def analyze_uploaded_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Analyze the uploaded events, items and users and return the summary row."""
    raw_feeds = map(Inputs(spark, sf_dir).delivered, ("events", "items", "users"))
    return loading.analyze_lines(*raw_feeds, scratch_path(spark, "deliveries")).report


def evaluate_uploaded_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train both models on the uploaded events and items, and return their hit rates on the uploaded test sessions."""
    inputs = Inputs(spark, sf_dir)
    scratch_dir = scratch_path(spark, "deliveries")
    visits, items, _ = loading.load_inputs(
        *map(inputs.delivered, ("events", "items", "users")), scratch_dir
    )
    return evaluate_both_models(
        visits,
        items,
        loading.load_sessions(inputs.delivered("sessions"), f"{scratch_dir}/sessions"),
    )


def catalog_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the uploaded item files into the catalog and return it with each item's merge outcome."""
    inputs = Inputs(spark, sf_dir)
    scratch_dir = scratch_path(spark, "catalog")
    catalog = loading.stored_catalog(spark, f"{scratch_dir}/table")
    catalog.upsert(0, inputs.catalog)
    return loading.upsert_catalog(
        catalog, inputs.delivered("items"), f"{scratch_dir}/delivery"
    )
