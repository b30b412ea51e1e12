"""Streaming hit rate: how often a user visits a recommended item soon after the request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.functions.times import HOUR, floor_to, utc_date
from clicktrail.models.hybrid import HYBRID_TOP_N, HybridModel
from clicktrail.operators.evaluation import hit_rate
from clicktrail.operators.requests import with_answers
from clicktrail.sources.batches import BatchLog
from clicktrail.streaming.feeds import MAX_OUT_OF_ORDERNESS, accepted_visits
from clicktrail.streaming.job import StreamJob


class StreamingHitRate(StreamJob):
    """Evaluates known users' requests from ``since_ts`` on. A hit needs a visit within ``attribution_seconds``.

    A stream-stream join would compare every request of a shared account with all of its visits. Instead, both
    streams are aggregated in sliding windows of two halves, each ``attribution_seconds`` long. A request is assigned
    to the window whose first half contains it. Per user and item, a window keeps the latest visit time in its first
    half and the earliest in its second. Requests are evaluated against these once the watermark closes the window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: HybridModel,
        since_ts: int = 0,
        attribution_seconds: int = HOUR // 2,
        top_n: int = HYBRID_TOP_N,
    ):
        super().__init__(spark, folder)
        self._model = model
        self._since_ts = since_ts
        self._patience = attribution_seconds
        self._top_n = top_n
        self._outcomes = BatchLog(
            spark, f"{folder}/outcomes", "query_id long, request_date date, hit boolean"
        )

    def writers(
        self, requests: DataFrame, visits: DataFrame
    ) -> dict[str, DataStreamWriter]:
        in_eval_period = F.unix_seconds("ts") >= self._since_ts
        request_events = (
            requests.withColumnRenamed("requested_at", "ts")
            .dropna(subset="user_id")
            .filter(in_eval_period)
        )
        visit_events = (
            accepted_visits(visits)
            .select("user_id", "item_id", "ts")
            .filter(in_eval_period)
        )
        window = F.window(
            "ts", f"{2 * self._patience} seconds", f"{self._patience} seconds"
        )
        epoch_seconds = F.col("second")
        in_first_half = floor_to(epoch_seconds, self._patience) == F.unix_seconds(
            "window.start"
        )
        closed_windows = (
            self._watermarked(visit_events, MAX_OUT_OF_ORDERNESS)
            .unionByName(
                self._watermarked(request_events, MAX_OUT_OF_ORDERNESS),
                allowMissingColumns=True,
            )
            .select(
                window,
                "user_id",
                "item_id",
                "query_id",
                "item_ids",
                F.unix_seconds("ts").alias("second"),
            )
            .filter(in_first_half | F.col("query_id").isNull())
            .groupBy("window", "user_id", "item_id", "query_id", "item_ids")
            .agg(
                F.max(F.when(in_first_half, epoch_seconds)).alias("early"),
                F.min(F.when(~in_first_half, epoch_seconds)).alias("late"),
            )
        )
        return {
            "outcomes": self._for_each_batch(closed_windows, self._decide),
            "set_aside": self._set_aside_writer(visits),
        }

    def outcomes(self) -> DataFrame:
        """Return every evaluated request with its ``request_date`` and ``hit`` flag."""
        return self._outcomes.read().drop("batch")

    def result(self) -> DataFrame:
        return hit_rate(self.outcomes(), "request_date").select(
            "request_date", "total", "hits", "hit_rate"
        )

    def _decide(self, closed_windows: DataFrame, batch_id: int) -> None:
        requests = closed_windows.dropna(subset="query_id").select(
            "window", "user_id", "query_id", "item_ids", F.col("early").alias("asked")
        )
        visits = closed_windows.dropna(subset="item_id").select(
            "window", "user_id", "item_id", "early", "late"
        )
        is_attributed = (F.col("early") > F.col("asked")) | (
            F.col("late") <= F.col("asked") + self._patience
        )
        outcomes = (
            with_answers(requests, self._model.answer(requests, self._top_n))
            .withColumn("item_id", F.explode_outer("recommended"))
            .join(visits, ["window", "user_id", "item_id"], "left")
            .groupBy("query_id", utc_date("asked").alias("request_date"))
            .agg((F.count_if(is_attributed) > 0).alias("hit"))
        )
        self._outcomes.append(batch_id, outcomes)
