"""Jobs that train models from raw visits and items and generate batch recommendations for a table of requests."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.models.attribute import ATTRIBUTE_TOP_N, AttributeModel
from clicktrail.models.hybrid import (
    HYBRID_TOP_N,
    LISTS_TABLE,
    HybridMatrices,
    HybridModel,
)
from clicktrail.models.neighborhood import recommend_by_summed_similarity
from clicktrail.operators.dimensions import build_item_catalog
from clicktrail.operators.requests import empty_if_null, with_answers
from clicktrail.operators.sessions import clean_visits
from clicktrail.operators.similarity import (
    CELL_KEY_COLUMNS,
    find_nearest_items,
    build_user_baskets,
    build_weighted_matrix,
    build_binary_matrix,
)
from clicktrail.operators.similarity_matrix import SimilarityMatrix
from clicktrail.session import run_concurrently
from clicktrail.sources.filesystem import children
from clicktrail.sources.scratch import materialize, materialize_all, scratch_path
from clicktrail.sources.tables import literal_table, write_table

Model = AttributeModel | HybridModel

MODEL_NAMES = ("attribute", "hybrid", "weighted_hybrid")

# The two models compared in reports, mapped to their default top-N.
MAIN_MODELS = {"attribute": ATTRIBUTE_TOP_N, "hybrid": HYBRID_TOP_N}


def default_top_n(name: str) -> int:
    """Return the default number of recommendations for a model."""
    return ATTRIBUTE_TOP_N if name == "attribute" else HYBRID_TOP_N


def union_by_model(dfs_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's key as a leading ``model_name`` column."""
    labeled_dfs = (
        df.select(F.lit(name).alias("model_name"), "*")
        for name, df in dfs_by_model.items()
    )
    return functools.reduce(DataFrame.unionByName, labeled_dfs)


def _select_model_columns(visits: DataFrame) -> DataFrame:
    return visits.select(*CELL_KEY_COLUMNS, *({"interaction"} & set(visits.columns)))


def prepare_training_tables(visits: DataFrame, items: DataFrame) -> list[DataFrame]:
    """Materialize the user-item pairs of the cleaned visits and the catalog, for jobs that train more than once."""
    return materialize_all(
        clean_visits(visits).select(*CELL_KEY_COLUMNS), build_item_catalog(items)
    )


def train_model(name: str, clean: DataFrame, catalog: DataFrame, top_n: int) -> Model:
    """Train one of ``MODEL_NAMES`` to recommend ``top_n`` items."""
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; choose from {MODEL_NAMES}")
    if name == "attribute":
        return AttributeModel.train(clean, catalog)
    return HybridModel.train(clean, catalog, top_n, weighted=name == "weighted_hybrid")


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load the model saved in ``model_dir``, detecting its type from the directory contents."""
    return (
        HybridModel if LISTS_TABLE in children(spark, model_dir) else AttributeModel
    ).load(spark, model_dir)


def recommend_with_models(
    top_n_by_model: dict[str, int],
    clean: DataFrame,
    catalog: DataFrame,
    requests: DataFrame,
) -> dict[str, DataFrame]:
    """Train the given models concurrently and materialize each one's top-N recommendations."""

    def make_task(name: str, top_n: int):
        return lambda: materialize(
            train_model(name, clean, catalog, top_n).answer(requests, top_n)
        )

    return dict(
        zip(
            top_n_by_model,
            run_concurrently(
                clean.sparkSession,
                *(make_task(*entry) for entry in top_n_by_model.items()),
            ),
        )
    )


def train_and_recommend(
    top_n_by_model: dict[str, int],
    visits: DataFrame,
    items: DataFrame,
    requests: DataFrame,
    clean: bool = True,
) -> dict[str, DataFrame]:
    """Train each model and return its ``recommended`` list per request. If ``clean`` is false, use the raw visits."""
    visits = (
        materialize(_select_model_columns(clean_visits(visits))) if clean else visits
    )
    recs_by_model = recommend_with_models(
        top_n_by_model, visits, materialize(build_item_catalog(items)), requests
    )
    return {
        name: with_answers(requests.select("query_id"), recs)
        for name, recs in recs_by_model.items()
    }


def serve_stored_model(
    model_dir: str, requests: DataFrame, top_n_values: Sequence[int]
) -> DataFrame:
    """Return the ``recommended`` list per request and ``top_n`` in ``top_n_values``, using only a saved model."""
    model = load_model(requests.sparkSession, model_dir)
    query_ids = requests.select("query_id")
    if isinstance(model, HybridModel):
        recs = query_ids.join(
            model.answer_lengths(requests, top_n_values), "query_id", "left"
        )
        recs = recs.select(
            "*", F.posexplode(F.lit(list(top_n_values))).alias("index", "top_n")
        )
        return recs.select(
            "query_id",
            "top_n",
            empty_if_null(F.get("answers", "index")).alias("recommended"),
        )
    # The attribute model's ranking does not depend on top_n, so shorter lists are prefixes of the longest one.
    recs = with_answers(query_ids, model.answer(requests, max(top_n_values)))
    recs = recs.withColumn("top_n", F.explode(F.lit(list(top_n_values))))
    return recs.select(
        "query_id", "top_n", F.slice("recommended", 1, "top_n").alias("recommended")
    )


def train_and_save_attribute_model(
    visits: DataFrame, items: DataFrame, model_dir: str
) -> AttributeModel:
    """Train the attribute model on cleaned visits, save it and return the reloaded model."""
    AttributeModel.train(clean_visits(visits), build_item_catalog(items)).save(
        model_dir
    )
    return AttributeModel.load(visits.sparkSession, model_dir)


def train_and_save_hybrid_matrices(
    visits: DataFrame, items: DataFrame, model_dir: str
) -> HybridMatrices:
    """Train the hybrid model's full matrices on cleaned visits, save them and return the saved copy."""
    return HybridMatrices.train(
        *materialize_all(
            _select_model_columns(clean_visits(visits)), build_item_catalog(items)
        ),
        model_dir,
    )


def measure_similarity_storage(
    visits: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Measure the stored similarity matrix when users with over ``max_narrow`` items are not expanded into pairs.

    Each threshold yields one row: ``n_wide_users`` and ``n_wide_cells`` for those users, ``n_listed_pairs`` for the
    rest, and ``n_nonzero``, the total number of nonzero cosine similarities, which does not depend on the threshold.
    """
    spark = visits.sparkSession
    weights = materialize(build_weighted_matrix(clean_visits(visits)))

    def measure_footprint(threshold: int) -> tuple:
        matrix_dir = scratch_path(spark, "item_similarity")
        SimilarityMatrix.of(build_user_baskets(weights, threshold, strict=True)).save(
            matrix_dir
        )
        matrix = SimilarityMatrix.load(spark, matrix_dir)
        wide_counts = (
            (matrix.wide.n_baskets, matrix.wide.members.count())
            if matrix.wide
            else (0, 0)
        )
        return threshold, *wide_counts, matrix.pairs.count(), matrix.n_nonzero()

    footprints = run_concurrently(
        spark,
        *(functools.partial(measure_footprint, threshold) for threshold in thresholds),
    )
    schema = "max_narrow int, n_wide_users long, n_wide_cells long, n_listed_pairs long, n_nonzero long"
    return literal_table(spark, footprints, schema)


def recommend_by_attributes(
    visits: DataFrame,
    items: DataFrame,
    requests: DataFrame,
    top_n: int = ATTRIBUTE_TOP_N,
) -> DataFrame:
    """Train the attribute model on cleaned visits and return recommendations for every request."""
    return AttributeModel.train(
        clean_visits(visits), build_item_catalog(items)
    ).recommend(requests, top_n)


def recommend_hybrid(
    visits: DataFrame,
    items: DataFrame,
    requests: DataFrame,
    top_n: int = HYBRID_TOP_N,
    weighted: bool = False,
) -> DataFrame:
    """Train the hybrid model on cleaned visits and return recommendations for every request.

    ``top_n`` sets the length of both the model's precomputed lists and the returned recommendations.
    """
    return HybridModel.train(
        clean_visits(visits), build_item_catalog(items), top_n, weighted
    ).recommend(requests, top_n)


def write_user_recommendations(
    visits: DataFrame,
    items: DataFrame,
    path: str,
    top_n: int = 5,
    n_neighbors: int = 10,
) -> DataFrame:
    """Recommend unseen items to every user based on their full history, overwriting the table at ``path``."""
    histories = materialize(build_binary_matrix(clean_visits(visits)))
    neighbors = find_nearest_items(histories, n_neighbors)
    return write_table(
        recommend_by_summed_similarity(
            histories, "user_id", neighbors, build_item_catalog(items), top_n
        ),
        path,
    )
