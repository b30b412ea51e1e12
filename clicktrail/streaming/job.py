"""Base class for streaming jobs, providing the checkpoint and table directory layout and the run modes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktrail.functions.times import DAY
from clicktrail.session import configured
from clicktrail.sources.filesystem import ensure_directory
from clicktrail.sources.tables import write_table
from clicktrail.streaming.feeds import Feed, Replay, rejected_visits

_END_OF_TIME = "9000-01-01"

# Merge session windows before the shuffle so that a hot user's rows are not all sent to one task.
_STREAMING_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class StreamJob(ABC):
    """A streaming job that resumes from the checkpoints in its ``folder`` after any shutdown or failure."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job. ``trigger`` is forwarded to Spark; if omitted, micro-batches run back to back."""
        with configured(self.spark, _STREAMING_CONF):
            return [
                (writer.trigger(**trigger) if trigger else writer)
                .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .start()
                for name, writer in self.writers(*streams).items()
            ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop. Open windows remain in state for the next run."""
        queries = self.start(*streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def finish(self, *streams: DataFrame) -> DataFrame:
        """Process the available input as the end of the stream, close all open windows, and return the result."""
        self.catch_up(*streams)
        self._end_input()
        self.catch_up(*streams)
        return self.result()

    def backfill(self, *feeds: Feed, period: int = DAY) -> DataFrame:
        """Run a new job over complete logs, one batch per ``period`` seconds of arrival time, and return the result."""
        replays = [Replay(self.spark, feed, period) for feed in feeds]
        period_starts = sorted(
            set().union(*(replay.periods for replay in replays))
        ) or [0]
        for period_start in period_starts:
            if period_start == period_starts[-1]:
                self._end_input()
            self.catch_up(*(replay.through(period_start) for replay in replays))
        return self.result()

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as a staging table, valid until the next micro-batch stages the same ``name``.

        The table is read back through the job's own SparkSession. A stateful stream's session has adaptive query
        execution disabled, so it would not split skewed joins.
        """
        path = f"{self.folder}/staging/{name}"
        return self.spark.read.schema(write_table(df, path).schema).parquet(path)

    def _for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Pass each non-empty micro-batch to ``handler``, staging it first to avoid recomputation."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = self._staged(batch_df, "batch")
            if not batch_df.isEmpty():
                handler(batch_df, batch_id)

        return stream.writeStream.foreachBatch(process_batch)

    def _watermarked(self, stream: DataFrame, delay: int) -> DataFrame:
        """Add a watermark of ``delay`` seconds on ``ts`` that advances past all rows at the end of input.

        The end of input is signaled by a sentinel row with only a far-future timestamp. Its own window never closes.
        """
        ensure_directory(self.spark, f"{self.folder}/end_of_input")
        sentinel = self.spark.readStream.schema("ts timestamp").parquet(
            f"{self.folder}/end_of_input"
        )
        return stream.unionByName(sentinel, allowMissingColumns=True).withWatermark(
            "ts", f"{delay} seconds"
        )

    def _end_input(self) -> None:
        sentinel = self.spark.range(1, numPartitions=1).select(
            F.lit(_END_OF_TIME).cast("timestamp").alias("ts")
        )
        sentinel.write.mode("append").parquet(f"{self.folder}/end_of_input")

    def _set_aside_writer(self, visits: DataFrame) -> DataStreamWriter:
        return (
            rejected_visits(visits)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/set_aside")
        )
