"""Filter documents with heuristic rules and anomaly detection on their text statistics.

An isolation forest scores every document. Labels are only used to calibrate the rejection threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.isolation_forest import IsolationForest
from clicktrail.llm.rows import bounded_sample
from clicktrail.llm.text_statistics import RATIOS, text_counts
from clicktrail.llm.texts import as_structs, map_texts
from clicktrail.sources.scratch import materialize, materialize_and_release

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
RULE_RATIOS = (
    "word_length",
    "symbol_share",
    "upper_share",
    "lower_share",
    "short_word_share",
    "stutter_share",
)

_COUNTS = tuple(
    dict.fromkeys(
        [*REPORTED_COUNTS, *(count for name in RULE_RATIOS for count in RATIOS[name])]
    )
)
_THRESHOLD_STEPS = 1000
# An average path length gets this score, so lower scores are not anomalous.
_BASELINE_ANOMALY_SCORE = 0.5


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules and the isolation forest, fit on at most ``n_trees * tree_rows`` sampled documents.

    Ratios are noisy for short texts, so every text is smoothed with a prior of ``prior_words`` words that are typical
    of the corpus. ``default_threshold`` is the fallback when the labels do not determine a threshold.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    n_trees: int = 200
    tree_rows: int = 64
    prior_words: int = 20
    default_threshold: float = 0.6
    seed: int = 0


def _rule_counts(texts: pa.Array) -> pa.StructArray:
    counts = text_counts(texts)
    return as_structs(**{name: counts[name] for name in _COUNTS})


def _smoothed_ratios(passed_df: DataFrame, prior_words: int) -> Column:
    """Return the rule ratios as an array, smoothed towards the medians of the documents that pass the base rules."""
    # Rounding the per-word counts to two decimals limits their cardinality, which keeps the median's state small.
    per_word_percents = (
        F.floor(F.try_divide(100 * F.col(name), "n_words") + 0.5) for name in _COUNTS
    )
    medians = passed_df.agg(
        *(F.median(percent) / 100 for percent in per_word_percents)
    ).first()
    smoothed = {
        name: F.col(name) + prior_words * (median or 0.0)
        for name, median in zip(_COUNTS, medians)
    }
    ratios = (
        F.try_divide(smoothed[numer], smoothed[denom])
        for numer, denom in map(RATIOS.get, RULE_RATIOS)
    )
    return F.array(*(F.coalesce(ratio, F.lit(0.0)) for ratio in ratios))


def _anomaly_score(counts_df: DataFrame, rules: QualityRules) -> Column:
    passed_df = counts_df.filter(~F.col("base_failed"))
    ratios = _smoothed_ratios(passed_df, rules.prior_words)
    sample_df = bounded_sample(
        passed_df,
        F.xxhash64(F.lit(rules.seed), *passed_df.columns),
        rules.n_trees * rules.tree_rows,
    )
    train_features = np.reshape(
        [row[0] for row in sample_df.select(ratios).collect()], (-1, len(RULE_RATIOS))
    )
    forest = IsolationForest.fit(
        train_features, rules.n_trees, rules.tree_rows, rules.seed
    )

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.anomaly_scores(
                features.flatten().to_numpy().reshape(-1, len(RULE_RATIOS))
            )
        )

    return score(ratios)


def calibrate_threshold(
    scored_df: DataFrame, labels: DataFrame, default: float
) -> float:
    """Return the ``anomaly_score`` rejection threshold that misclassifies the fewest labelled documents.

    Searches from 0.5 to 1 in steps of 0.001. Ties go to the threshold closest to ``default``.
    """
    labelled_df = scored_df.join(
        labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1)), "doc_id"
    )
    histogram = labelled_df.groupBy(
        F.col("quality").cast("int"), F.floor(F.col("anomaly_score") * _THRESHOLD_STEPS)
    )
    counts = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for quality, step, n in histogram.count().collect():
        counts[quality, step] = n
    bad_kept, good_kept = counts.cumsum(axis=1) - counts
    steps = range(
        round(_BASELINE_ANOMALY_SCORE * _THRESHOLD_STEPS), _THRESHOLD_STEPS + 1
    )
    best_step = min(
        steps,
        key=lambda step: (
            bad_kept[step] - good_kept[step],
            abs(step - default * _THRESHOLD_STEPS),
        ),
    )
    return best_step / _THRESHOLD_STEPS


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row of ``docs``, calibrating the threshold on ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Returns ``doc_id``, the ``REPORTED_COUNTS`` as defined by ``text_counts``, ``base_failed`` (too few words or too
    many repeated words), ``kept`` (passed the base rules and scored below the threshold), ``anomaly_score`` and
    ``threshold``.

    Null or empty texts have counts of 0 and fail. Duplicate rows get the same result, and rows with a null id are also
    evaluated. Null labels are ignored, and the default threshold applies if there are no labels. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    fields = ", ".join(f"{name} long" for name in _COUNTS)
    counts_df = docs.select(
        "doc_id",
        map_texts(docs.sparkSession, _rule_counts, f"struct<{fields}>").alias("counts"),
    )
    base_failed = F.expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    counts_df = materialize(
        counts_df.select("doc_id", "counts.*").withColumn("base_failed", base_failed)
    )

    output_cols = ["doc_id", *REPORTED_COUNTS, "base_failed"]
    scored_df = materialize_and_release(
        counts_df.select(
            *output_cols, _anomaly_score(counts_df, rules).alias("anomaly_score")
        ),
        counts_df,
    )
    threshold = calibrate_threshold(
        scored_df.filter(~F.col("base_failed")), labels, rules.default_threshold
    )
    is_kept = ~F.col("base_failed") & (F.col("anomaly_score") < threshold)
    return scored_df.select(
        *output_cols,
        is_kept.alias("kept"),
        "anomaly_score",
        F.lit(threshold).alias("threshold"),
    )
