"""Parquet streaming sources and validation of live visits."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.times import DAY, to_epoch_seconds, floor_to
from clicktrail.operators.sessions import is_complete_visit, with_event_time
from clicktrail.sources.filesystem import children, ensure_directory, move
from clicktrail.sources.scratch import scratch_path
from clicktrail.sources.tables import REQUESTS_SCHEMA, VISITS_SCHEMA

# Maximum difference between a visit's event time and its arrival time, in either direction.
ARRIVAL_TOLERANCE = DAY

# A maximally late visit can follow a maximally early one. This watermark delay guarantees that no accepted
# visit is dropped.
MAX_OUT_OF_ORDERNESS = 2 * ARRIVAL_TOLERANCE + 1


@dataclass(frozen=True)
class Feed:
    """A Parquet file, or a directory to which files are added in the order of their ``arrival`` column.

    If ``since_ts`` (epoch seconds) is set, rows that arrived before it are skipped.
    """

    path: str
    schema: str
    arrival: str
    since_ts: int | None = None

    def stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        """Read the feed as a stream, oldest file first, with at most ``max_files`` files per micro-batch."""
        reader = spark.readStream.schema(self.schema)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # A glob matches either a single file or a directory; a plain path would have to be a directory.
        parent, _, name = self.path.rstrip("/").rpartition("/")
        return self._since_start(reader.parquet(f"{parent or '.'}/{{{name}}}"))

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the rows that have arrived so far as a batch DataFrame."""
        return self._since_start(spark.read.schema(self.schema).parquet(self.path))

    def _since_start(self, df: DataFrame) -> DataFrame:
        if self.since_ts is None:
            return df
        return df.filter(
            F.col(self.arrival) >= F.timestamp_seconds(F.lit(self.since_ts))
        )


class Replay:
    """Replays a stored log as a stream, one arrival ``period`` at a time. The log's files may be in any order."""

    def __init__(self, spark: SparkSession, feed: Feed, period: int):
        self._spark = spark
        self._staging = scratch_path(spark, "periods")
        self._inbox = scratch_path(spark, "inbox")
        self._feed = replace(feed, path=f"{self._inbox}/*")
        period_start = F.coalesce(
            floor_to(F.unix_seconds(feed.arrival), period), F.lit(0)
        )
        feed.stored(spark).withColumn("period", period_start).write.partitionBy(
            "period"
        ).parquet(self._staging)
        partition_specs = (
            name.partition("=") for name in children(spark, self._staging)
        )
        self.periods = {
            int(period_start)
            for column, _, period_start in partition_specs
            if column == "period"
        }
        ensure_directory(spark, self._inbox)

    def through(self, period: int) -> DataFrame:
        """Publish the partition that starts at ``period`` (epoch seconds) and return the stream."""
        ensure_directory(self._spark, f"{self._staging}/period={period}")
        move(self._spark, f"{self._staging}/period={period}", f"{self._inbox}/{period}")
        return self._feed.stream(self._spark)


def visit_feed(path: str) -> Feed:
    """Return the feed for the visit log."""
    return Feed(path, VISITS_SCHEMA, "received_at")


def request_feed(path: str) -> Feed:
    """Return the feed for recommendation requests."""
    return Feed(path, REQUESTS_SCHEMA, "requested_at")


def _rejection_reason() -> Column:
    delay = to_epoch_seconds("received_at") - F.col("unix_ts")
    return (
        F.when(~is_complete_visit() | F.col("received_at").isNull(), "incomplete")
        .when(delay > ARRIVAL_TOLERANCE, "too late")
        .when(delay < -ARRIVAL_TOLERANCE, "too early")
    )


def accepted_visits(visits: DataFrame) -> DataFrame:
    """Return the complete visits within the arrival tolerance, with their event time as ``ts``."""
    return with_event_time(visits.filter(_rejection_reason().isNull()))


def rejected_visits(visits: DataFrame) -> DataFrame:
    """Return the visits that fail validation, with the rejection ``reason``."""
    return visits.withColumn("reason", _rejection_reason()).dropna(subset="reason")
