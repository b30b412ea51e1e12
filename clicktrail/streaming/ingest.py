"""Streaming ingestion of the visit log into the visits and user-item weight tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.functions.numbers import usable_weight
from clicktrail.functions.times import utc_date
from clicktrail.operators.sessions import VISIT, filter_complete_visits
from clicktrail.operators.similarity import CELL_KEY_COLUMNS
from clicktrail.partitioning import drop_local_duplicates
from clicktrail.sources.batches import AdditiveTable
from clicktrail.sources.tables import VISITS_SCHEMA
from clicktrail.streaming.feeds import MAX_OUT_OF_ORDERNESS, accepted_visits
from clicktrail.streaming.job import StreamJob


class VisitIngest(StreamJob):
    """Deduplicates accepted visits and appends them to a table partitioned by ``visit_date``.

    Each task writes one file per date in a batch. Set ``max_writers`` to cap the task count and reduce small files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_writers: int | None = None
    ):
        super().__init__(spark, folder)
        self._max_writers = max_writers

    def writers(self, visits: DataFrame) -> dict[str, DataStreamWriter]:
        deduped = (
            drop_local_duplicates(accepted_visits(visits), VISIT)
            .withWatermark("ts", f"{MAX_OUT_OF_ORDERNESS} seconds")
            .dropDuplicates([*CELL_KEY_COLUMNS, "ts"])
            .withColumn("visit_date", utc_date("unix_ts"))
            .drop("ts")
        )
        if self._max_writers is not None:
            deduped = deduped.coalesce(self._max_writers)
        writer = (
            deduped.writeStream.format("parquet")
            .partitionBy("visit_date")
            .option("path", f"{self.folder}/visits")
        )
        return {"visits": writer, "set_aside": self._set_aside_writer(visits)}

    def result(self) -> DataFrame:
        return self.spark.read.schema(f"{VISITS_SCHEMA}, visit_date date").parquet(
            f"{self.folder}/visits"
        )


class StreamingUserItemMatrix(StreamJob):
    """Maintains ``n_visits``, ``last_ts`` and the mean ``weight`` per user-item pair, over all complete visits."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id long, item_id long, n_visits long, last_ts long, weight_sum double, n_weights long"
        merge_funcs = {
            "n_visits": "sum",
            "last_ts": "max",
            "weight_sum": "sum",
            "n_weights": "sum",
        }
        self._cells = AdditiveTable(
            spark,
            f"{folder}/cells",
            schema,
            tuple(CELL_KEY_COLUMNS),
            merges=merge_funcs,
        )

    def writers(self, visits: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "cells": filter_complete_visits(visits).writeStream.foreachBatch(
                self._merge
            )
        }

    def result(self) -> DataFrame:
        weight = F.try_divide("weight_sum", "n_weights")
        return self._cells.read().select(
            *CELL_KEY_COLUMNS, "n_visits", "last_ts", weight.alias("weight")
        )

    def _merge(self, visits: DataFrame, batch_id: int) -> None:
        weight = usable_weight(F.col("interaction"))
        batch_aggregates = visits.groupBy(*CELL_KEY_COLUMNS).agg(
            F.count("*").alias("n_visits"),
            F.max("unix_ts").alias("last_ts"),
            F.sum(weight).alias("weight_sum"),
            F.count(weight).alias("n_weights"),
        )
        self._cells.upsert(batch_id, batch_aggregates)
