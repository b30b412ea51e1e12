"""Periodically retrain the hybrid model and promote a version only if it outperforms the live one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.errors import InputError
from clicktrail.functions.times import WEEK, utc_date
from clicktrail.models.hybrid import HYBRID_TOP_N, HybridModel
from clicktrail.operators.evaluation import hit_rate, holdout_cases, score_cases
from clicktrail.operators.sessions import (
    clean_visits,
    received_before,
    session_sequences,
)
from clicktrail.session import run_concurrently
from clicktrail.sources.batches import BatchLog
from clicktrail.sources.scratch import release
from clicktrail.sources.tables import literal_table

_DECISION_SCHEMA = (
    "total long, hits long, live_hits long, promoted boolean, live_version int"
)


class ModelRegistry:
    """Registry of the model versions stored under ``registry_dir`` and their promotion decisions.

    A decision is written after its model is saved and records which version is live from then on. That single write
    acts as the commit, so readers never see a rejected or partially written model.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry_dir: str,
        top_n: int = HYBRID_TOP_N,
        trial_seconds: int = WEEK,
    ):
        self._spark = spark
        self._folder = registry_dir
        self._top_n = top_n
        self._trial_seconds = trial_seconds
        self._decisions = BatchLog(
            spark,
            f"{registry_dir}/decisions",
            f"version_no int, cut_date date, {_DECISION_SCHEMA}",
        )

    def consider(
        self, version: int, visits: DataFrame, catalog: DataFrame, cutoff_ts: int
    ) -> None:
        """Train a candidate on the visits received before ``cutoff_ts`` and evaluate it on subsequent sessions.

        The candidate is promoted if it is the first version or has more hits than the live one on the same sessions.
        Versions must be submitted in ascending order; a version that already has a decision is skipped.
        """
        if version <= max(self._decisions.batches(), default=-1):
            return
        is_training = received_before(cutoff_ts)
        live_version = self.live_version()
        eval_visits = visits.filter(
            ~is_training
            & received_before(cutoff_ts + self._trial_seconds)
            & (F.col("unix_ts") >= cutoff_ts)
        )
        candidate, eval_cases = run_concurrently(
            self._spark,
            lambda: HybridModel.train(
                clean_visits(visits.filter(is_training)), catalog, self._top_n
            ),
            lambda: holdout_cases(session_sequences(clean_visits(eval_visits))),
        )

        def count_hits(model: HybridModel) -> int:
            return hit_rate(
                score_cases(eval_cases, model.answer(eval_cases, self._top_n))
            ).first()["hits"]

        n_cases, candidate_hits, live_hits, _ = run_concurrently(
            self._spark,
            eval_cases.count,
            lambda: count_hits(candidate),
            lambda: None if live_version is None else count_hits(self.live_model()),
            lambda: candidate.save(self._model_folder(version)),
        )
        promoted = live_version is None or candidate_hits > live_hits
        decision = (
            version,
            cutoff_ts,
            n_cases,
            candidate_hits,
            live_hits,
            promoted,
            version if promoted else live_version,
        )
        decision_df = literal_table(
            self._spark, [decision], f"version_no int, cut_ts long, {_DECISION_SCHEMA}"
        )
        self._decisions.append(
            version, decision_df.withColumn("cut_date", utc_date("cut_ts"))
        )
        release(candidate.lists, eval_cases)

    def decisions(self) -> DataFrame:
        """Return one row per evaluated version, with its evaluation results and the resulting ``live_version``."""
        return self._decisions.read().drop("batch")

    def live_version(self) -> int | None:
        """Return the live version number, or None if no version has been published."""
        latest = self._decisions.batches()[-1:]
        return self._decisions.read(latest).first()["live_version"] if latest else None

    def live_model(self) -> HybridModel:
        """Load the live model from storage."""
        version = self.live_version()
        if version is None:
            raise InputError(f"no model has been published in {self._folder}")
        return HybridModel.load(self._spark, self._model_folder(version))

    def _model_folder(self, version: int) -> str:
        return f"{self._folder}/versions/{version}"
