"""Streaming sessionization of the visit log. Clean sessions are emitted once no accepted visit can change them."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.functions.times import utc_date
from clicktrail.operators.dimensions import with_category
from clicktrail.operators.sessions import SESSION_GAP, VISIT
from clicktrail.sources.batches import AdditiveTable, BatchLog
from clicktrail.streaming.feeds import MAX_OUT_OF_ORDERNESS, accepted_visits
from clicktrail.streaming.job import StreamJob
from clicktrail.streaming.journal import VisitJournal


class _EndedSessionJob(StreamJob):
    """Tracks session spans with Spark's session windows and looks up the items of ended sessions in the journal."""

    def __init__(self, spark: SparkSession, folder: str, gap: int):
        super().__init__(spark, folder)
        self._journal = VisitJournal(spark, f"{folder}/journal", gap)

    def writers(self, visits: DataFrame) -> dict[str, DataStreamWriter]:
        accepted = accepted_visits(visits)
        # Shorten the gap by half a second because session_window also merges visits exactly one gap apart.
        window = F.session_window(
            "ts", f"{self._journal.gap * 1000 - 500} milliseconds"
        )
        ended_spans = (
            self._watermarked(accepted, MAX_OUT_OF_ORDERNESS)
            .groupBy("user_id", window)
            .agg(F.min("unix_ts").alias("first_ts"), F.max("unix_ts").alias("last_ts"))
            .drop("session_window")
        )
        # Process visits and ended sessions in one query so that the journal never lags behind the sessions.
        combined = ended_spans.unionByName(
            accepted.select(*VISIT, "event_seq"), allowMissingColumns=True
        )
        return {
            "sessions": self._for_each_batch(combined, self._process),
            "set_aside": self._set_aside_writer(visits),
        }

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        n_visits, n_ended = batch_df.agg(
            F.count("item_id"), F.count("first_ts")
        ).first()
        if n_visits:
            self._journal.record(batch_df.dropna(subset="item_id"))
        if n_ended:
            sessions = self._journal.sequences(batch_df.dropna(subset="first_ts"))
            self._store(sessions.filter(F.size("item_ids") >= 2), batch_id)

    @abstractmethod
    def _store(self, sessions: DataFrame, batch_id: int) -> None:
        """Store the clean sessions that ended in a batch. The batch is replayed if the job stops partway through."""


class StreamingSessions(_EndedSessionJob):
    """Appends each clean session to a table exactly once, after it ends."""

    def __init__(self, spark: SparkSession, folder: str, gap: int = SESSION_GAP):
        super().__init__(spark, folder, gap)
        schema = "user_id long, start_ts long, end_ts long, item_ids array<long>"
        self._sessions = BatchLog(spark, f"{folder}/sessions", schema)

    def result(self) -> DataFrame:
        return self._sessions.read().drop("batch")

    def _store(self, sessions: DataFrame, batch_id: int) -> None:
        self._sessions.append(batch_id, sessions)


class StreamingExitCounts(_EndedSessionJob):
    """Updates the ``exit_count`` per ``exit_date`` and ``category`` as sessions end."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        gap: int = SESSION_GAP,
    ):
        super().__init__(spark, folder, gap)
        self._catalog = catalog
        schema = "exit_date date, category string, exit_count long"
        keys = ("exit_date", "category")
        self._counts = AdditiveTable(
            spark, f"{folder}/exit_counts", schema, keys, merges={"exit_count": "sum"}
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _store(self, sessions: DataFrame, batch_id: int) -> None:
        exits_by_item = sessions.groupBy(
            utc_date("end_ts").alias("exit_date"),
            F.element_at("item_ids", -1).alias("item_id"),
        ).agg(F.count("*").alias("exit_count"))
        exits_by_category = with_category(exits_by_item, self._catalog).groupBy(
            *self._counts.keys
        )
        self._counts.upsert(
            batch_id, exits_by_category.agg(F.sum("exit_count").alias("exit_count"))
        )
