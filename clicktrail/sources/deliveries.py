"""Parse delivered CSV files whose column order varies by file, retaining malformed lines.

Spark's CSV reader applies one schema to all files, so the files are read as *lines* instead: ``file_name``,
``line_id`` (the order within the file) and ``raw_line``. Each line is then parsed against its own file's header.
"""

import warnings
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.errors import InputError, require_columns
from clicktrail.functions.text import csv_fields, parse_decimal, parse_id
from clicktrail.partitioning import prepare_skew_join_lookup
from clicktrail.sources.scratch import materialize

LINE_COLUMNS = ["file_name", "line_id", "raw_line"]

# The largest epoch second that fits in a 64-bit nanosecond timestamp. Larger values are usually milliseconds.
MAX_TIMESTAMP = 9_223_372_036

_REQUIRED_EVENT_FIELDS = ("user_id", "item_id", "timestamp")
_SESSION_FIELDS = ("session_id", "user_id", "session_items")


class ParsedDelivery(NamedTuple):
    """Parsed valid records, and rejected raw lines with their file name and rejection ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the lines of the files, directories or globs in ``paths``. Large files are read in parallel."""
    block_keys = ["file_name", "block_start"]
    lines = materialize(
        spark.read.text(paths, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("raw_line"),
        )
    )
    block_min_ids = lines.groupBy(*block_keys).agg(F.min("place").alias("first_place"))
    line_id = F.col("block_start") + F.col("place") - F.col("first_place") + 1
    return (
        lines.join(block_min_ids, block_keys)
        .withColumn("line_id", line_id)
        .select(*LINE_COLUMNS)
    )


def _drop_empty_lines(lines: DataFrame) -> DataFrame:
    require_columns(lines, LINE_COLUMNS, "the table of delivered lines")
    return lines.select(
        *LINE_COLUMNS, F.regexp_replace("raw_line", r"\r+\z", "").alias("text")
    ).filter(F.col("text") != "")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` (an array of column names) and its line ID as ``header_id``."""
    return prepare_skew_join_lookup(
        _drop_empty_lines(lines)
        .groupBy("file_name")
        .agg(
            F.min("line_id").alias("header_id"),
            csv_fields(F.min_by("text", "line_id")).alias("header"),
        )
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    return (
        _drop_empty_lines(lines)
        .join(extract_file_headers(lines), "file_name")
        .filter(F.col("line_id") > F.col("header_id"))
        .withColumn("fields", csv_fields("text"))
    )


def _field(name: Column | str) -> Column:
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def _first_rejection_reason(*rules: tuple[Column, str]) -> Column:
    field_count_rule = (F.size("fields") > F.size("header"), "too many fields")
    return F.coalesce(
        *(F.when(condition, reason) for condition, reason in (field_count_rule, *rules))
    ).alias("reason")


def _describe_missing_columns(lines: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return a message for each of ``columns`` that is missing from at least one header."""
    missing = (
        extract_file_headers(lines)
        .select(
            "file_name",
            F.explode(F.array_except(F.lit(list(columns)), "header")).alias("name"),
        )
        .groupBy("name")
        .agg(F.count("*"), F.min("file_name"))
    )
    return [
        f"{n} file(s) have no {name} column, among them {example}"
        for name, n, example in sorted(missing.collect())
    ]


def _warn_of_missing_columns(lines: DataFrame, columns: Sequence[str]) -> None:
    for message in _describe_missing_columns(lines, columns):
        warnings.warn(message, stacklevel=3)


def _split_accepted_rejected(parsed: DataFrame) -> ParsedDelivery:
    accepted = parsed.filter(F.col("reason").isNull()).drop("raw_line", "reason")
    return ParsedDelivery(
        accepted, parsed.dropna(subset="reason").select(*LINE_COLUMNS, "reason")
    )


def parse_events(lines: DataFrame) -> ParsedDelivery:
    """Parse typed visits. ``interaction`` defaults to 1 in files without that column; other columns go to ``extra``."""
    _warn_of_missing_columns(lines, _REQUIRED_EVENT_FIELDS)
    extra_names = F.array_except(
        F.array_compact("header"), F.lit([*_REQUIRED_EVENT_FIELDS, "interaction"])
    )
    raw_interaction = _field("interaction")
    columns = {
        "user_id": parse_id(_field("user_id"), padded=True),
        "item_id": parse_id(_field("item_id"), padded=True),
        "unix_ts": parse_id(_field("timestamp"), padded=True),
        "interaction": F.when(
            F.array_contains("header", "interaction"), parse_decimal(raw_interaction)
        ).otherwise(1.0),
        "extra": F.map_from_arrays(extra_names, F.transform(extra_names, _field)),
    }
    reason = _first_rejection_reason(
        (F.col("user_id").isNull(), "bad user_id"),
        (F.col("item_id").isNull(), "bad item_id"),
        (
            F.col("unix_ts").isNull() | (F.col("unix_ts") > MAX_TIMESTAMP),
            "bad timestamp",
        ),
        (
            F.col("interaction").isNull() & raw_interaction.isNotNull(),
            "bad interaction",
        ),
    )
    return _split_accepted_rejected(
        materialize(
            _parse_records(lines)
            .withColumns(columns)
            .select(*LINE_COLUMNS, *columns, reason)
        )
    )


def _parse_dimension(
    lines: DataFrame, key: str, attributes: Sequence[str]
) -> ParsedDelivery:
    """Parse dimension records, deduplicated per file. If a key's records conflict within a file, all are rejected."""
    _warn_of_missing_columns(lines, [key, *attributes])
    columns = {
        key: parse_id(_field(key), padded=True),
        **{name: _field(name) for name in attributes},
    }
    parsed = materialize(
        _parse_records(lines)
        .withColumns(columns)
        .select(
            *LINE_COLUMNS,
            *columns,
            _first_rejection_reason((F.isnull(key), f"bad {key}")),
        )
    )
    valid, malformed = _split_accepted_rejected(parsed)
    row = F.struct(*attributes)
    deduplicated = valid.groupBy("file_name", key).agg(
        F.min(row).alias("row"), (F.min(row) == F.max(row)).alias("agreed")
    )
    conflicting = (
        parsed.filter(F.col("reason").isNull())
        .join(
            prepare_skew_join_lookup(deduplicated.filter(~F.col("agreed"))),
            ["file_name", key],
            "left_semi",
        )
        .select(*LINE_COLUMNS, F.lit(f"conflicting rows for {key}"))
    )
    return ParsedDelivery(
        deduplicated.filter("agreed").select("file_name", key, "row.*"),
        malformed.union(conflicting),
    )


def parse_items(lines: DataFrame, attributes: Sequence[str]) -> ParsedDelivery:
    """Parse one row per file and item. Attributes missing from a header are null and trigger a warning."""
    return _parse_dimension(lines, "item_id", attributes)


def parse_users(lines: DataFrame) -> ParsedDelivery:
    """Parse one row per file and user. Columns other than ``user_id`` and ``country`` are ignored."""
    return _parse_dimension(lines, "user_id", ["country"])


def parse_sessions(lines: DataFrame) -> DataFrame:
    """Parse test sessions as string columns. No line is rejected, but each header must have all required columns."""
    errors = _describe_missing_columns(lines, _SESSION_FIELDS)
    if errors:
        raise InputError("; ".join(errors))
    return _parse_records(lines).select(
        "file_name", *(_field(name).alias(name) for name in _SESSION_FIELDS)
    )
