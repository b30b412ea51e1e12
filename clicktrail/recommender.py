"""High-level API to load, analyze, train, recommend and evaluate, plus an inference-only model server."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from clicktrail.jobs.analysis import AnalysisTables, write_analysis
from clicktrail.jobs.evaluation import EvaluationTables, write_evaluation
from clicktrail.jobs.loading import load_inputs
from clicktrail.jobs.recommending import Model, default_top_n, load_model, train_model
from clicktrail.models.attribute import ATTRIBUTE_TOP_N
from clicktrail.models.hybrid import HybridModel
from clicktrail.operators.dimensions import (
    ATTRIBUTES,
    build_item_catalog,
    build_user_dimension,
)
from clicktrail.operators.evaluation import parse_sessions
from clicktrail.operators.sessions import SESSION_GAP, clean_visits, session_sequences
from clicktrail.sources.deliveries import read_lines
from clicktrail.sources.exports import write_session_csv, write_session_lines
from clicktrail.sources.scratch import materialize, materialize_all, scratch_path
from clicktrail.sources.tables import literal_table

_EXPORTERS = {"lines": write_session_lines, "csv": write_session_csv}


class ModelServer:
    """Serves recommendations from a single model, returning ``top_n`` items per request by default."""

    def __init__(self, spark: SparkSession, model: Model | None, top_n: int):
        self.spark = spark
        self._model = model
        self._top_n = top_n

    @staticmethod
    def load(spark: SparkSession, model_dir: str) -> ModelServer:
        """Load a saved model without the visit log. Hybrid models reject a ``top_n`` above their ``list_length``."""
        model = load_model(spark, model_dir)
        return ModelServer(
            spark,
            model,
            model.list_length if isinstance(model, HybridModel) else ATTRIBUTE_TOP_N,
        )

    def recommend(self, requests: DataFrame, top_n: int | None = None) -> DataFrame:
        """Return ranked recommendations for requests with ``query_id`` and ``item_ids`` columns."""
        model, top_n = self._model_for(top_n)
        return model.recommend(requests, top_n)

    def recommend_one(
        self, item_ids: Sequence[int], top_n: int | None = None
    ) -> list[int]:
        """Recommend item IDs for one session. Each call runs Spark jobs, so use ``recommend`` for batches."""
        request = literal_table(
            self.spark, [(0, list(item_ids))], "query_id long, item_ids array<long>"
        )
        return [
            item_id
            for _, item_id in sorted(
                self.recommend(request, top_n).select("rec_rank", "item_id").collect()
            )
        ]

    def evaluate(
        self,
        test_sessions: DataFrame,
        output_dir: str | None = None,
        top_n: int | None = None,
    ) -> EvaluationTables:
        """Compute the leave-last-out hit rate on sessions with ``session_id``, ``user_id`` and ``session_items``."""
        model, top_n = self._model_for(top_n)
        output_dir = output_dir or scratch_path(self.spark, "evaluation")
        return write_evaluation(model, parse_sessions(test_sessions), output_dir, top_n)

    def _model_for(self, top_n: int | None) -> tuple[Model, int]:
        """Return the active model and the effective ``top_n``."""
        if self._model is None:
            raise RuntimeError("there is no model yet; call train() first")
        return self._model, self._top_n if top_n is None else top_n


class Recommender(ModelServer):
    """Runs analysis and trains models on an item catalog, user table and visit log. The log is cleaned only once."""

    def __init__(
        self,
        items: DataFrame,
        users: DataFrame,
        visits: DataFrame,
        gap: int = SESSION_GAP,
        attributes: Sequence[str] = ATTRIBUTES,
    ):
        super().__init__(visits.sparkSession, None, ATTRIBUTE_TOP_N)
        self.catalog, self.users = materialize_all(
            build_item_catalog(items, attributes), build_user_dimension(users)
        )
        self._visits = visits
        self._gap = gap
        self._train_for: Callable[[int], Model] | None = None

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        items_path: str,
        users_path: str,
        events_path: str,
        output_dir: str | None = None,
        gap: int = SESSION_GAP,
        attributes: Sequence[str] = ATTRIBUTES,
    ) -> Recommender:
        """Load CSVs with headers from files, directories or globs.

        Accepted rows and rejected lines are written to ``output_dir``.
        """
        lines = (
            read_lines(spark, path) for path in (events_path, items_path, users_path)
        )
        visits, items, users = load_inputs(
            *lines, output_dir or scratch_path(spark, "deliveries"), attributes
        )
        return cls(items, users, visits, gap, attributes)

    @cached_property
    def clean(self) -> DataFrame:
        """The cleaned visits, materialized on first access."""
        return materialize(clean_visits(self._visits, self._gap))

    def analyze(self, output_dir: str | None = None, bins: int = 10) -> AnalysisTables:
        """Write and return the summary report, session length histogram and item visit counts."""
        output_dir = output_dir or scratch_path(self.spark, "analysis")
        return write_analysis(self.clean, self.catalog, self.users, output_dir, bins)

    def train(
        self,
        model_name: str = "attribute",
        top_n: int | None = None,
        clean: bool = True,
    ) -> Model:
        """Train the ``attribute``, ``hybrid`` or ``weighted_hybrid`` model and make it the active model.

        ``top_n`` sets the default number of recommendations. If omitted, it is 5 for ``attribute`` and 10 otherwise.
        With ``clean=False``, the model trains on the raw visits, which do not need timestamps.
        """
        train_fn = partial(
            train_model, model_name, self.clean if clean else self._visits, self.catalog
        )
        top_n = default_top_n(model_name) if top_n is None else top_n
        self._model, self._top_n, self._train_for = train_fn(top_n), top_n, train_fn
        return self._model

    def export_sessions(self, path: str, layout: str = "lines") -> None:
        """Export the cleaned sessions as ``lines`` of items and target, or as a ``csv`` of test sessions."""
        if layout not in _EXPORTERS:
            raise ValueError(
                f"unknown layout {layout!r}; choose from {sorted(_EXPORTERS)}"
            )
        _EXPORTERS[layout](session_sequences(self.clean), path)

    def _model_for(self, top_n: int | None) -> tuple[Model, int]:
        """Return the active model and the effective ``top_n``.

        If ``top_n`` exceeds a hybrid model's ``list_length``, the model is retrained and reused for later calls.
        """
        model, top_n = super()._model_for(top_n)
        if isinstance(model, HybridModel) and top_n > model.list_length:
            self._model = self._train_for(top_n)
        return self._model, top_n
