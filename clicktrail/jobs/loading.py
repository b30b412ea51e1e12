"""Jobs that ingest CSV files into tables. They take raw lines as returned by ``deliveries.read_lines``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.jobs.analysis import AnalysisTables, analyze
from clicktrail.operators.dimensions import ATTRIBUTES, get_attribute_columns
from clicktrail.operators.sessions import with_event_time
from clicktrail.session import run_concurrently
from clicktrail.sources import deliveries
from clicktrail.sources.batches import BatchLog, KeyedTable
from clicktrail.sources.scratch import materialize
from clicktrail.sources.tables import read_stored, write_table, write_tables

_EVENTS_SCHEMA = (
    "file_name string, line_id long, user_id long, item_id long, unix_ts long, ts timestamp, "
    "interaction double, extra map<string, string>"
)
_REJECTED_SCHEMA = "file_name string, line_id long, raw_line string, reason string"


def load_events(lines: DataFrame, folder: str) -> DataFrame:
    """Append event files not yet loaded into ``folder`` to its ``accepted`` and ``rejected`` tables.

    Returns all accepted rows, including those from earlier loads. A load is committed once its file names are recorded.
    """
    spark = lines.sparkSession
    file_log = BatchLog(spark, f"{folder}/files", "file_name string")
    accepted_log = BatchLog(spark, f"{folder}/accepted", _EVENTS_SCHEMA)
    rejected_log = BatchLog(spark, f"{folder}/rejected", _REJECTED_SCHEMA)

    new_lines = lines.join(file_log.read(), "file_name", "left_anti")
    if not new_lines.isEmpty():
        batch_id = len(file_log.batches())
        delivery = deliveries.parse_events(new_lines)
        run_concurrently(
            spark,
            lambda: accepted_log.replace(batch_id, with_event_time(delivery.accepted)),
            lambda: rejected_log.replace(batch_id, delivery.rejected),
        )
        file_log.append(batch_id, new_lines.select("file_name").distinct())
    return accepted_log.read(file_log.batches()).drop("batch")


def _store(delivery: deliveries.ParsedDelivery, folder: str) -> DataFrame:
    return write_tables(folder, **delivery._asdict())["accepted"]


def load_items(
    lines: DataFrame, folder: str, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Write the ``accepted`` and ``rejected`` tables, and return the accepted rows, one per file and item."""
    return _store(deliveries.parse_items(lines, attributes), folder)


def load_users(lines: DataFrame, folder: str) -> DataFrame:
    """Write the ``accepted`` and ``rejected`` tables, and return the accepted rows, one per file and user."""
    return _store(deliveries.parse_users(lines), folder)


def load_sessions(lines: DataFrame, folder: str) -> DataFrame:
    """Write and return the ``accepted`` table of test sessions, ready for the evaluation jobs."""
    return write_table(deliveries.parse_sessions(lines), f"{folder}/accepted")


def _deduplicate_by_last_file(df: DataFrame, key: str) -> DataFrame:
    value_columns = [name for name in df.columns if name not in ("file_name", key)]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*value_columns), "file_name").alias("row"))
        .select(key, "row.*")
    )


def _load_as_visits(lines: DataFrame, folder: str) -> DataFrame:
    return _store(deliveries.parse_events(lines), folder).withColumn(
        "event_seq", F.struct("file_name", "line_id")
    )


def load_inputs(
    event_lines: DataFrame,
    item_lines: DataFrame,
    user_lines: DataFrame,
    folder: str,
    attributes: Sequence[str] = ATTRIBUTES,
) -> list[DataFrame]:
    """Load the three feeds, overwriting any earlier load, and return them as visits, items and users.

    Ids found in several files keep the row from the last file by name. Visits with equal timestamps keep file order.
    """
    return run_concurrently(
        event_lines.sparkSession,
        lambda: _load_as_visits(event_lines, f"{folder}/events"),
        lambda: _deduplicate_by_last_file(
            load_items(item_lines, f"{folder}/items", attributes), "item_id"
        ),
        lambda: _deduplicate_by_last_file(
            load_users(user_lines, f"{folder}/users"), "user_id"
        ),
    )


def rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected ``lines`` by ``feed`` and ``reason`` for the latest ``load_inputs`` run in ``folder``."""
    rejected_tables = (
        read_stored(spark, f"{folder}/{feed}/rejected").withColumn("feed", F.lit(feed))
        for feed in ("events", "items", "users")
    )
    return (
        reduce(DataFrame.unionByName, rejected_tables)
        .groupBy("feed", "reason")
        .agg(F.count("*").alias("lines"))
    )


def analyze_lines(
    event_lines: DataFrame, item_lines: DataFrame, user_lines: DataFrame, folder: str
) -> AnalysisTables:
    """Load the three feeds into ``folder`` and write the analysis tables to its ``analysis`` subfolder."""
    return analyze(
        *load_inputs(event_lines, item_lines, user_lines, folder), f"{folder}/analysis"
    )


def analyze_files(
    spark: SparkSession, items_path: str, users_path: str, events_path: str, folder: str
) -> AnalysisTables:
    """Run ``analyze_lines`` on CSV files, folders or globs."""
    lines = (
        deliveries.read_lines(spark, path)
        for path in (events_path, items_path, users_path)
    )
    return analyze_lines(*lines, folder)


def stored_catalog(
    spark: SparkSession, path: str, attributes: Sequence[str] = ATTRIBUTES
) -> KeyedTable:
    """Return the catalog table maintained by ``upsert_catalog``."""
    schema = ", ".join(["item_id long", *(f"{name} string" for name in attributes)])
    return KeyedTable(spark, path, schema, ("item_id",))


def upsert_catalog(catalog: KeyedTable, lines: DataFrame, folder: str) -> DataFrame:
    """Upsert item files in file name order, and return the catalog with each item's ``outcome``.

    A file overwrites the attributes in its header, even with nulls, and leaves the rest unchanged. Only inserted and
    updated items are written. Accepted and rejected lines are stored in ``folder``.
    """
    existing_items = catalog.read()
    attributes = get_attribute_columns(existing_items)
    latest_values = [
        F.max(
            F.when(F.array_contains("header", name), F.struct("file_name", name))
        ).alias(f"new_{name}")
        for name in attributes
    ]
    merged_columns = {
        name: F.when(F.isnotnull(f"new_{name}"), F.col(f"new_{name}")[name]).otherwise(
            F.col(name)
        )
        for name in attributes
    }
    has_changed = F.array(*merged_columns.values()) != F.array(*attributes)
    changes = materialize(
        load_items(lines, folder, attributes)
        .join(deliveries.extract_file_headers(lines), "file_name")
        .groupBy("item_id")
        .agg(*latest_values)
        .join(existing_items.withColumn("known", F.lit(True)), "item_id", "left")
        .withColumns(
            {
                **merged_columns,
                "outcome": F.when(F.isnull("known"), "inserted").when(
                    has_changed, "updated"
                ),
            }
        )
        .select(*existing_items.columns, "outcome")
        .dropna(subset="outcome")
    )
    if not changes.isEmpty():
        catalog.upsert(catalog.last_batch() + 1, changes)
    return (
        catalog.read()
        .join(changes.select("item_id", "outcome"), "item_id", "left")
        .fillna({"outcome": "unchanged"})
    )
