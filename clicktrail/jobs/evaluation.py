"""Model evaluation and comparison jobs. Every job starts from raw visits and items."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.jobs.recommending import (
    MAIN_MODELS,
    Model,
    recommend_with_models,
    union_by_model,
    default_top_n,
    train_model,
    prepare_training_tables,
)
from clicktrail.models.popularity import recommend_popular
from clicktrail.operators.dimensions import build_item_catalog
from clicktrail.operators.evaluation import (
    coverage,
    hit_rate,
    holdout_cases,
    metrics_by_cutoff,
    parse_sessions,
    score_cases,
    skipped_sessions,
)
from clicktrail.operators.requests import explode_answers
from clicktrail.operators.sessions import clean_visits, session_sequences
from clicktrail.session import run_concurrently
from clicktrail.sources.tables import write_table, write_tables


class EvaluationTables(NamedTuple):
    """Evaluation output tables, each stored in a subfolder of the same name."""

    summary: DataFrame
    sessions: DataFrame
    skipped: DataFrame


def _summarize_hit_rate(scored: DataFrame, top_n: int) -> DataFrame:
    return hit_rate(scored).select(F.lit(top_n).alias("top_n"), "*")


def write_evaluation(
    model: Model,
    sequences: DataFrame,
    folder: str,
    top_n: int,
    cases: DataFrame | None = None,
) -> EvaluationTables:
    """Write a trained model's hit rate, per-session results, and the sessions skipped as too short.

    Pass ``cases`` to reuse the ``holdout_cases`` of ``sequences`` if they were precomputed during training.
    """
    cases = holdout_cases(sequences) if cases is None else cases
    scored = (
        score_cases(cases, model.answer(cases, top_n))
        .drop("query_id")
        .withColumnRenamed("item_ids", "seeds")
    )
    tables = write_tables(folder, sessions=scored, skipped=skipped_sessions(sequences))
    return EvaluationTables(
        write_table(
            _summarize_hit_rate(tables["sessions"], top_n), f"{folder}/summary"
        ),
        **tables,
    )


def evaluate(
    model_name: str,
    visits: DataFrame,
    items: DataFrame,
    test_sessions: DataFrame,
    folder: str,
    top_n: int | None = None,
) -> EvaluationTables:
    """Clean the inputs, train the named model and evaluate it on ``test_sessions``."""
    top_n = default_top_n(model_name) if top_n is None else top_n
    sequences = parse_sessions(test_sessions)
    model, cases = run_concurrently(
        visits.sparkSession,
        lambda: train_model(
            model_name, clean_visits(visits), build_item_catalog(items), top_n
        ),
        lambda: holdout_cases(sequences),
    )
    return write_evaluation(model, sequences, folder, top_n, cases)


def score_both_models(
    visits: DataFrame, items: DataFrame, test_sessions: DataFrame
) -> DataFrame:
    """Return one row per test case and model, with the ``recommended`` list and a ``hit`` flag."""
    cases = holdout_cases(parse_sessions(test_sessions))
    recs_by_model = recommend_with_models(
        MAIN_MODELS, *prepare_training_tables(visits, items), cases
    )
    return union_by_model(
        {name: score_cases(cases, recs) for name, recs in recs_by_model.items()}
    )


def _compute_hit_rates(
    top_n_by_model: dict[str, int],
    visits: DataFrame,
    items: DataFrame,
    sequences: DataFrame,
) -> DataFrame:
    cases, training_tables = run_concurrently(
        visits.sparkSession,
        lambda: holdout_cases(sequences),
        lambda: prepare_training_tables(visits, items),
    )
    recs_by_model = recommend_with_models(top_n_by_model, *training_tables, cases)
    return union_by_model(
        {
            name: _summarize_hit_rate(score_cases(cases, recs_by_model[name]), top_n)
            for name, top_n in top_n_by_model.items()
        }
    )


def evaluate_both_models(
    visits: DataFrame, items: DataFrame, test_sessions: DataFrame
) -> DataFrame:
    """Compute the hit rate of each main model at its default ``top_n``."""
    return _compute_hit_rates(MAIN_MODELS, visits, items, parse_sessions(test_sessions))


def compare_models(
    visits: DataFrame,
    items: DataFrame,
    test_sessions: DataFrame,
    cutoffs: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Compute hit rate and reciprocal rank at each cutoff for both models and a popularity baseline."""
    cleaned_visits, catalog = prepare_training_tables(visits, items)
    cases = holdout_cases(parse_sessions(test_sessions))
    recs_by_model = recommend_with_models(
        dict.fromkeys(MAIN_MODELS, max(cutoffs)), cleaned_visits, catalog, cases
    )
    recs_by_model["popular"] = recommend_popular(cases, cleaned_visits, max(cutoffs))
    return union_by_model(
        {
            name: metrics_by_cutoff(score_cases(cases, recs), cutoffs)
            for name, recs in recs_by_model.items()
        }
    )


def evaluate_on_later_sessions(
    visits: DataFrame, items: DataFrame, split_ts: int, top_n: int = 5
) -> DataFrame:
    """Compute both models' hit rates on a temporal split: train on visits before ``split_ts``, test on the rest."""
    is_train = F.col("unix_ts") < split_ts
    test_sequences = session_sequences(clean_visits(visits.filter(~is_train)))
    return _compute_hit_rates(
        dict.fromkeys(MAIN_MODELS, top_n),
        visits.filter(is_train),
        items,
        test_sequences,
    )


def measure_coverage(
    visits: DataFrame, items: DataFrame, requests: DataFrame
) -> DataFrame:
    """Measure the per-category coverage and concentration of both models' recommendations for ``requests``."""
    cleaned_visits, catalog = prepare_training_tables(visits, items)
    recs_by_model = recommend_with_models(
        MAIN_MODELS, cleaned_visits, catalog, requests
    )
    return union_by_model(
        {
            name: coverage(explode_answers(recs), catalog)
            for name, recs in recs_by_model.items()
        }
    )
