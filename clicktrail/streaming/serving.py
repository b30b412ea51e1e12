"""Streaming jobs that serve recommendations for requests and live sessions from a trained hybrid model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.functions.times import floor_to
from clicktrail.models.hybrid import HYBRID_TOP_N, HybridModel
from clicktrail.operators.requests import with_answers
from clicktrail.operators.sessions import (
    SESSION,
    SESSION_GAP,
    VISIT,
    session_number,
    aggregate_time_spans,
)
from clicktrail.sources.batches import BatchLog, KeyedTable
from clicktrail.streaming.feeds import MAX_OUT_OF_ORDERNESS, accepted_visits
from clicktrail.streaming.job import StreamJob
from clicktrail.streaming.journal import VisitJournal


class StreamingRecommendations(StreamJob):
    """Appends exactly one ``recommended`` list per request, empty if the model returns no recommendations."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: HybridModel,
        top_n: int = HYBRID_TOP_N,
    ):
        super().__init__(spark, folder)
        self._model = model
        self._top_n = top_n
        self._answers = BatchLog(
            spark, f"{folder}/answers", "query_id long, recommended array<long>"
        )

    def writers(self, requests: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "answers": requests.select("query_id", "item_ids").writeStream.foreachBatch(
                self._answer
            )
        }

    def result(self) -> DataFrame:
        return self._answers.read().drop("batch")

    def _answer(self, requests: DataFrame, batch_id: int) -> None:
        recommendations = self._model.answer(requests, self._top_n)
        self._answers.append(
            batch_id, with_answers(requests.select("query_id"), recommendations)
        )


class StreamingSessionRecommendations(StreamJob):
    """Maintains one row per user with the latest session's ``start_ts``, ``item_ids`` and ``recommended`` items.

    Each row also stores the time spans of the few sessions that a late visit could still merge with the latest one.
    Rows are sorted by user, so a batch reads spans only from the Parquet pages that contain its users.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: HybridModel,
        top_n: int = HYBRID_TOP_N,
        gap: int = SESSION_GAP,
    ):
        super().__init__(spark, folder)
        self._model = model
        self._top_n = top_n
        self._journal = VisitJournal(spark, f"{folder}/journal", gap)
        schema = (
            "user_id long, start_ts long, item_ids array<long>, recommended array<long>, "
            "spans array<struct<first_ts: long, last_ts: long>>"
        )
        self._users = KeyedTable(
            spark, f"{folder}/users", schema, ("user_id",), sorted_by=("user_id",)
        )

    def writers(self, visits: DataFrame) -> dict[str, DataStreamWriter]:
        users_writer = self._for_each_batch(
            accepted_visits(visits).select(*VISIT, "event_seq"), self._refresh
        )
        return {"users": users_writer, "set_aside": self._set_aside_writer(visits)}

    def result(self) -> DataFrame:
        return self._users.read().drop("spans")

    def _refresh(self, visits: DataFrame, batch_id: int) -> None:
        self._journal.record(visits)
        spans = self._staged(self._recent_spans(visits), "spans")
        latest_sessions = self._journal.sequences(
            spans.select("user_id", F.inline(F.slice("spans", -1, 1)))
        )
        requests = self._staged(
            latest_sessions.withColumn("query_id", F.col("user_id")), "requests"
        )
        recommendations = with_answers(
            requests, self._model.answer(requests, self._top_n)
        )
        self._users.upsert(batch_id, recommendations.join(spans, "user_id"))

    def _recent_spans(self, visits: DataFrame) -> DataFrame:
        """Merge new visits into the stored ``spans`` of each user in the batch and return recent spans in time order."""
        gap = self._journal.gap
        new_spans = aggregate_time_spans(visits, floor_to("unix_ts", gap)).select(
            "user_id", "first_ts", "last_ts"
        )
        sessions = (
            self._users.lookup(new_spans)
            .select("user_id", F.inline("spans"))
            .unionByName(new_spans)
            .withColumn("session_id", session_number(gap))
            .groupBy(*SESSION)
            .agg(
                F.struct(
                    F.min("first_ts").alias("first_ts"),
                    F.max("last_ts").alias("last_ts"),
                ).alias("span")
            )
            .groupBy("user_id")
            .agg(
                F.sort_array(F.collect_list("span")).alias("spans"),
                F.max("span.last_ts").alias("last_seen"),
            )
        )
        cutoff_ts = F.col("last_seen") - MAX_OUT_OF_ORDERNESS - gap
        return sessions.select(
            "user_id",
            F.filter("spans", lambda span: span["last_ts"] > cutoff_ts).alias("spans"),
        )
