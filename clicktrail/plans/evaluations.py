"""Queries that evaluate the recommendation models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.text import join_ids
from clicktrail.jobs import end_to_end
from clicktrail.jobs.evaluation import (
    compare_models,
    evaluate,
    evaluate_on_later_sessions,
    measure_coverage,
    score_both_models,
)
from clicktrail.jobs.releases import ModelRegistry
from clicktrail.models.attribute import AttributeModel
from clicktrail.models.hybrid import HybridModel
from clicktrail.operators import evaluation
from clicktrail.operators.evaluation import (
    holdout_cases,
    leave_last_out,
    parse_sessions,
    score_cases,
)
from clicktrail.plans.inputs import RELEASE_CUTOFFS, TRAINING_END, Inputs
from clicktrail.sources.scratch import materialize, scratch_path


def _evaluate_hit_rate(spark: SparkSession, sf_dir: str, model: str) -> DataFrame:
    inputs = Inputs(spark, sf_dir)
    return evaluate(
        model,
        inputs.visits,
        inputs.items,
        inputs.test_sessions,
        scratch_path(spark, "evaluation"),
    ).summary


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each test session's raw item list and split it into seed items and a held-out target."""
    return leave_last_out(parse_sessions(Inputs(spark, sf_dir).test_sessions)).select(
        "session_id",
        "user_id",
        join_ids("item_ids").alias("seeds"),
        F.size("item_ids").alias("n_seeds"),
        "target",
    )


def evaluate_attribute_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the attribute model's hit rate on the test sessions."""
    return _evaluate_hit_rate(spark, sf_dir, "attribute")


def evaluate_hybrid_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hybrid model's hit rate on the test sessions."""
    return _evaluate_hit_rate(spark, sf_dir, "hybrid")


def evaluate_hybrid_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hybrid model's hit rate with visits weighted by interaction, to check whether weighting helps."""
    return _evaluate_hit_rate(spark, sf_dir, "weighted_hybrid")


def session_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's recommendations per test session and whether they include the target."""
    inputs = Inputs(spark, sf_dir)
    return score_both_models(inputs.visits, inputs.items, inputs.test_sessions).select(
        "model_name",
        "session_id",
        "user_id",
        "target",
        join_ids("recommended").alias("recommended"),
        "hit",
    )


def attribute_target_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each target among all items by attribute score, to show the effect of tie-breaking."""
    inputs = Inputs(spark, sf_dir)
    cases = holdout_cases(parse_sessions(inputs.test_sessions))
    return (
        AttributeModel.train(inputs.clean, inputs.catalog)
        .target_ranks(cases)
        .drop("query_id", "item_ids")
    )


def model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare both models and a popularity baseline at k = 1, 5 and 10."""
    inputs = Inputs(spark, sf_dir)
    return compare_models(inputs.visits, inputs.items, inputs.test_sessions)


def temporal_holdout_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute both models' hit rates, training on earlier visits and testing on later sessions to avoid leakage."""
    inputs = Inputs(spark, sf_dir)
    return evaluate_on_later_sessions(inputs.visits, inputs.items, TRAINING_END)


def hit_rate_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hybrid model's hit rate by country, target category and number of seed items."""
    inputs = Inputs(spark, sf_dir)
    cases = holdout_cases(parse_sessions(inputs.test_sessions))
    scored = score_cases(
        cases, HybridModel.train(inputs.clean, inputs.catalog).answer(cases)
    )
    return evaluation.hit_rate_by_segment(scored, inputs.catalog, inputs.directory)


def recommendation_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each model's catalog coverage and exposure inequality by category."""
    inputs = Inputs(spark, sf_dir)
    return measure_coverage(inputs.visits, inputs.items, inputs.requests)


def run_all_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the resumable end-to-end pipeline and return both models' hit rates on the exported sessions."""
    inputs = Inputs(spark, sf_dir)
    return end_to_end.run_all_stages(
        inputs.visits, inputs.items, inputs.users, scratch_path(spark, "stages")
    )


def release_retrained_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train four weekly versions of the hybrid model and return the release decisions.

    Each version is published only if it outperforms the live model on the following week's data.
    """
    inputs = Inputs(spark, sf_dir)
    registry = ModelRegistry(spark, scratch_path(spark, "releases"))
    catalog = materialize(inputs.catalog)
    for version, cutoff_ts in enumerate(RELEASE_CUTOFFS, start=1):
        registry.consider(version, inputs.visits, catalog, cutoff_ts)
    return registry.decisions()
