"""Export sessions as text files for other tools. The input has ``user_id``, ``session_id`` and ``item_ids``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.text import join_ids
from clicktrail.sources.scratch import materialize
from clicktrail.sources.tables import overwrite_writer

_CSV_SCHEMA = "session_id string, user_id string, session_items string"


def write_session_lines(sequences: DataFrame, path: str) -> DataFrame:
    """Write one line per session, with no header: its items, a tab, and the last item repeated as the target.

    The files, read in name order, are sorted by user and session. Returns each session's ``text_line``.
    """
    text_line = F.concat_ws(
        "\t", join_ids("item_ids"), F.element_at("item_ids", -1).cast("string")
    )
    lines = materialize(
        sequences.select("user_id", "session_id", text_line.alias("text_line"))
    )
    overwrite_writer(
        lines.orderBy("user_id", "session_id").select("text_line"), path
    ).save(format="text")
    return lines


def write_session_csv(sequences: DataFrame, path: str) -> None:
    """Write test sessions as CSV files with a header. Each item list is a single quoted field."""
    df = sequences.select(
        "session_id", "user_id", join_ids("item_ids").alias("session_items")
    )
    overwrite_writer(df, path).save(format="csv", header=True)


def read_session_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_session_csv`` as strings. Fails on a header mismatch or a malformed line."""
    return spark.read.csv(
        path, schema=_CSV_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_session_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read exported sessions with ``item_ids`` exactly as written, including negative IDs."""
    return read_session_csv(spark, path).withColumn(
        "item_ids", F.split("session_items", ",").cast("array<long>")
    )
