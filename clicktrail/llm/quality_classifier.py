"""Score document quality with an additive model trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.additive_model import AdditiveModel, BoostingParams
from clicktrail.llm.rows import bounded_sample
from clicktrail.llm.text_statistics import RATIOS, text_counts, text_ratios
from clicktrail.llm.texts import as_lists, map_texts
from clicktrail.sources.scratch import materialize, release

FEATURES = (*RATIOS, "n_words")


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = text_counts(texts)
    return np.column_stack([text_ratios(counts), counts["n_words"]])


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    return as_lists(
        _extract_features(texts).ravel(), np.full(len(texts), len(FEATURES))
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A classifier that scores each document on its full text alone. Model table indices refer to ``FEATURES``."""

    model: AdditiveModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 50_000,
        boosting: BoostingParams = BoostingParams(),
    ) -> "QualityClassifier":
        """Train on at most ``max_training_rows`` labelled documents, sampled by a hash of their ids.

        ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1. Other values, and ids without a document, are ignored.
        Multiple labels for the same id are averaged. If there are no labelled documents, every score is 0.5.
        """
        valid_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("quality"))
        )
        valid_labels = materialize(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = bounded_sample(
            valid_labels, F.xxhash64("doc_id"), max_training_rows
        )
        features = map_texts(docs.sparkSession, _extract_feature_lists, "array<double>")
        sample = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(
                F.xxhash64("doc_id").alias("draw"),
                "quality",
                features.alias("features"),
            )
            .orderBy("draw", "features")
            .limit(max_training_rows)
            .toArrow()
        )
        release(valid_labels)
        feature_matrix = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        return cls(
            AdditiveModel.fit(feature_matrix, sample["quality"].to_numpy(), boosting)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of good quality, and ``predicted``, which is 1 if the score is at least 0.5.

        A null text is scored as an empty string. Every row is scored regardless of its id, and empty input gives empty
        output. Existing columns with these two names are replaced.
        """
        scored = docs.withColumn("score", self._chance(docs.sparkSession))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``min_score``, unchanged and without a shuffle."""
        return docs.filter(self._chance(docs.sparkSession) >= min_score)

    def _chance(self, spark: SparkSession) -> Column:
        return map_texts(
            spark,
            lambda texts: pa.array(self.model.probabilities(_extract_features(texts))),
            "double",
        )
