"""Stores the items of open sessions in a table rather than in streaming state.

A shared account's session can last for days. If its visits were held in a state row, that row would grow without
bound and be rewritten by a single task in every batch. State therefore holds only a session's first and last
timestamps, and its items are looked up here on demand.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.times import DAY, floor_to
from clicktrail.operators.sessions import (
    SESSION,
    VISIT_ORDER,
    compact_visits,
    session_sequences,
)
from clicktrail.sources.filesystem import children

_SCHEMA = "user_id long, item_id long, unix_ts long, event_seq long, period long"
_PARTITION_PERIOD = 2 * DAY


@dataclass(frozen=True)
class VisitJournal:
    """Compacted visits partitioned by ``period``. Partitions older than every open session may be expired."""

    spark: SparkSession
    path: str
    gap: int

    def record(self, visits: DataFrame) -> None:
        """Append visits. Duplicate writes are safe because only the first visit to an item counts."""
        compacted = compact_visits(visits, self.gap).withColumn(
            "period", floor_to("unix_ts", _PARTITION_PERIOD)
        )
        compacted.hint("rebalance", "period").write.mode("append").partitionBy(
            "period"
        ).parquet(self.path)

    def sequences(self, spans: DataFrame) -> DataFrame:
        """Return ``start_ts``, ``end_ts`` and ``item_ids`` for each session in ``spans``.

        Each span must cover a whole session, identified by ``user_id``, ``first_ts`` and ``last_ts``.
        """
        buckets = F.sequence(
            floor_to("first_ts", self.gap),
            floor_to("last_ts", self.gap),
            F.lit(self.gap),
        )
        sessions = spans.select(
            "user_id",
            F.col("first_ts").alias("session_id"),
            F.explode(buckets).alias("slot"),
        )
        visits = self._between(*spans.agg(F.min("first_ts"), F.max("last_ts")).first())
        first_visits = (
            visits.withColumn("slot", floor_to("unix_ts", self.gap))
            .join(sessions, ["user_id", "slot"])
            .groupBy(*SESSION, "item_id")
            .agg(F.min(F.struct(*VISIT_ORDER)).alias("first"))
            .select(*SESSION, "item_id", "first.*")
        )
        return session_sequences(first_visits).drop("session_id")

    def _between(self, first_ts: int, last_ts: int) -> DataFrame:
        partitions = {
            f"period={start}"
            for start in range(
                first_ts - first_ts % _PARTITION_PERIOD, last_ts + 1, _PARTITION_PERIOD
            )
        }
        paths = [
            f"{self.path}/{name}"
            for name in children(self.spark, self.path)
            if name in partitions
        ]
        return (
            self.spark.read.schema(_SCHEMA)
            .option("basePath", self.path)
            .parquet(*paths)
        )
