"""Resumable pipeline for cleaning, analysis, export, training and evaluation."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from clicktrail.jobs.analysis import write_clean_visits, write_analysis
from clicktrail.jobs.evaluation import write_evaluation
from clicktrail.jobs.recommending import MAIN_MODELS, union_by_model, train_model
from clicktrail.models.attribute import AttributeModel
from clicktrail.models.hybrid import HybridModel
from clicktrail.operators.dimensions import build_item_catalog, build_user_dimension
from clicktrail.operators.evaluation import holdout_cases
from clicktrail.operators.sessions import session_sequences
from clicktrail.session import once, run_concurrently
from clicktrail.sources.exports import read_session_sequences, write_session_csv
from clicktrail.sources.filesystem import has_success_marker, mark_complete
from clicktrail.sources.tables import read_stored, read_stored_tables, write_tables


def run_all_stages(
    visits: DataFrame, items: DataFrame, users: DataFrame, folder: str
) -> DataFrame:
    """Run every stage not yet completed in ``folder``, and return the hit rates of both models.

    Each stage writes to its own subfolder and adds a success marker last. Stages read only completed upstream
    stages, and a stage without a marker is rerun. Use a new ``folder`` for new inputs.
    """
    spark = visits.sparkSession

    def run_stage(name: str, write: Callable[[str], object]) -> str:
        path = f"{folder}/{name}"
        if not has_success_marker(spark, path):
            write(path)
            mark_complete(spark, path)
        return path

    def clean_inputs(path: str) -> None:
        run_concurrently(
            spark,
            lambda: write_tables(
                path,
                catalog=build_item_catalog(items),
                users=build_user_dimension(users),
            ),
            lambda: write_clean_visits(visits, f"{path}/visits"),
        )

    cleaned_visits, catalog, user_dim = read_stored_tables(
        spark, run_stage("clean", clean_inputs), "visits", "catalog", "users"
    )

    @once
    def get_test_sessions() -> DataFrame:
        export_path = run_stage(
            "export",
            lambda path: write_session_csv(session_sequences(cleaned_visits), path),
        )
        return read_session_sequences(spark, export_path)

    get_cases = once(lambda: holdout_cases(get_test_sessions()))

    def train_and_evaluate(name: str, load_model: Callable) -> DataFrame:
        top_n = MAIN_MODELS[name]
        eval_stage = f"{name}_evaluation"
        model_path, _ = run_concurrently(
            spark,
            lambda: run_stage(
                f"{name}_model",
                lambda path: train_model(name, cleaned_visits, catalog, top_n).save(
                    path
                ),
            ),
            (
                get_test_sessions
                if has_success_marker(spark, f"{folder}/{eval_stage}")
                else get_cases
            ),
        )
        run_stage(
            eval_stage,
            lambda path: write_evaluation(
                load_model(spark, model_path),
                get_test_sessions(),
                path,
                top_n,
                get_cases(),
            ),
        )
        return read_stored(spark, f"{folder}/{eval_stage}/summary")

    attribute_summary, hybrid_summary, _ = run_concurrently(
        spark,
        lambda: train_and_evaluate("attribute", AttributeModel.load),
        lambda: train_and_evaluate("hybrid", HybridModel.load),
        lambda: run_stage(
            "analysis",
            lambda path: write_analysis(cleaned_visits, catalog, user_dim, path),
        ),
    )
    return union_by_model({"attribute": attribute_summary, "hybrid": hybrid_summary})
