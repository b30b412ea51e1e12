"""Hybrid recommender: item-based collaborative filtering, optionally blended with content-based results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.errors import InputError
from clicktrail.models.attribute import AttributeModel
from clicktrail.operators.baskets import MAX_NARROW
from clicktrail.operators.ranking import ordered_list
from clicktrail.operators.requests import explode_answers, empty_if_null, explode_seeds
from clicktrail.operators.similarity import (
    CELL_KEY_COLUMNS,
    WEIGHTED_DECIMALS,
    pad_neighbors,
    padded_neighbors,
    build_user_baskets,
    build_weighted_matrix,
    build_binary_matrix,
)
from clicktrail.operators.similarity_matrix import SimilarityMatrix
from clicktrail.partitioning import prepare_skew_join_lookup, repartition_for_fanout
from clicktrail.session import run_concurrently
from clicktrail.sources.scratch import materialize
from clicktrail.sources.sorted_tables import filter_by_keys, write_sorted
from clicktrail.sources.tables import literal_table, read_stored, write_table

HYBRID_TOP_N = 10
LISTS_TABLE = "neighbor_lists"


@dataclass(frozen=True)
class HybridModel:
    """Ranked ``neighbor_ids`` for each visited ``item_id`` in the catalog, truncated to ``list_length``.

    Recommendations are the seeds' neighbour lists, concatenated and deduplicated, with the seeds removed. Nothing is
    re-ranked, so the first seed takes priority. Items missing from the catalog can be recommended but cannot be seeds.
    """

    lists: DataFrame
    list_length: int

    @classmethod
    def train(
        cls,
        visits: DataFrame,
        catalog: DataFrame,
        top_n: int = HYBRID_TOP_N,
        weighted: bool = False,
    ) -> HybridModel:
        """Compute ``top_n`` neighbours per item, weighting visits by interaction if ``weighted``, otherwise equally.

        ``visits`` is normally cleaned already. With raw visits, every row that has a user and an item is used.
        """
        visits = visits.dropna(subset=CELL_KEY_COLUMNS)
        matrix = (
            build_weighted_matrix(visits) if weighted else build_binary_matrix(visits)
        )
        return cls.from_neighbors(padded_neighbors(matrix, top_n), catalog, top_n)

    @classmethod
    def from_neighbors(
        cls, neighbors: DataFrame, catalog: DataFrame, list_length: int
    ) -> HybridModel:
        """Build a model from precomputed ranked neighbours."""
        neighbor_lists = neighbors.groupBy("item_id").agg(
            ordered_list("neighbor_id", "neighbor_rank").alias("neighbor_ids")
        )
        return cls(
            materialize(neighbor_lists.join(catalog.select("item_id"), "item_id")),
            list_length,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> HybridModel:
        """Load a saved model."""
        neighbor_lists = read_stored(spark, f"{folder}/{LISTS_TABLE}")
        return cls(
            neighbor_lists,
            neighbor_lists.schema["neighbor_ids"].metadata["list_length"],
        )

    def save(self, folder: str) -> None:
        """Save the model as a single table, with ``list_length`` in the column metadata."""
        neighbor_lists = self.lists.withMetadata(
            "neighbor_ids", {"list_length": self.list_length}
        )
        write_table(neighbor_lists, f"{folder}/{LISTS_TABLE}")

    def answer(self, requests: DataFrame, top_n: int = HYBRID_TOP_N) -> DataFrame:
        """Return a ``recommended`` array for each request with at least one visited seed in the catalog.

        Each seed contributes its first ``top_n`` neighbours. Raises ``InputError`` if that exceeds ``list_length``.
        """
        return self.answer_lengths(requests, [top_n]).select(
            "query_id", F.col("answers")[0].alias("recommended")
        )

    def answer_lengths(self, requests: DataFrame, lengths: Sequence[int]) -> DataFrame:
        """Like ``answer``, but return an ``answers`` array with one result per value in ``lengths``, using one join."""
        max_length = max(lengths)
        if max_length > self.list_length:
            raise InputError(
                f"the model has lists of {self.list_length} items; train it for top_n={max_length} or more"
            )
        neighbor_lists = ordered_list(
            F.slice("neighbor_ids", 1, max_length), "seed_pos"
        )

        def build_recommendations(top_n: int) -> Column:
            truncated_lists = (
                neighbor_lists
                if top_n == max_length
                else F.transform(neighbor_lists, lambda ids: F.slice(ids, 1, top_n))
            )
            return F.slice(
                F.array_except(F.flatten(truncated_lists), F.collect_list("item_id")),
                1,
                top_n,
            )

        answers = F.array(*map(build_recommendations, lengths)).alias("answers")
        return (
            explode_seeds(requests)
            .join(self.lists, "item_id")
            .groupBy("query_id")
            .agg(answers)
        )

    def recommend(self, requests: DataFrame, top_n: int = HYBRID_TOP_N) -> DataFrame:
        """Return recommendations as rows of ``query_id``, ``rec_rank`` and ``item_id``."""
        return explode_answers(self.answer(requests, top_n))


def blend(
    content: DataFrame, collaborative: DataFrame, top_n: int = HYBRID_TOP_N
) -> DataFrame:
    """Merge two models' recommendations, ``content`` first, and tag each with its ``origin``."""
    merged = F.slice(
        F.array_union(empty_if_null("content"), empty_if_null("recommended")), 1, top_n
    )
    answers = (
        content.select("query_id", F.col("recommended").alias("content"))
        .join(collaborative, "query_id", "full")
        .withColumn("recommended", merged)
    )
    origin = F.when(F.array_contains("content", F.col("item_id")), "content").otherwise(
        "collaborative"
    )
    return explode_answers(answers, origin.alias("origin"))


def collaborative_candidates(requests: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return the distinct neighbours of each request's seeds in order of first occurrence, with their source seed."""
    first_occurrences = (
        repartition_for_fanout(
            explode_seeds(requests).join(
                prepare_skew_join_lookup(neighbors), "item_id"
            ),
            "query_id",
        )
        .groupBy("query_id", "neighbor_id")
        .agg(
            F.min(F.struct("seed_pos", "neighbor_rank", "item_id", "similarity")).alias(
                "first"
            )
        )
    )
    return first_occurrences.select(
        "query_id",
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("first"))
        .alias("pos"),
        F.col("neighbor_id").alias("item_id"),
        F.col("first.item_id").alias("seed_id"),
        "first.similarity",
    )


@dataclass(frozen=True)
class HybridMatrices:
    """The hybrid model's full matrices, from which neighbour lists of any length can be derived.

    ``weights`` is stored sorted by user. ``similarity`` is stored in factorized form, so storage grows only linearly
    with a crawler's visits.
    """

    weights: DataFrame
    similarity: SimilarityMatrix
    labels: AttributeModel

    @classmethod
    def train(
        cls,
        visits: DataFrame,
        catalog: DataFrame,
        folder: str,
        max_narrow: int = MAX_NARROW,
    ) -> HybridMatrices:
        """Compute interaction weights, positive item cosine similarities and label matrices, and save to ``folder``."""

        def save_weights_and_similarity() -> None:
            weights = write_sorted(
                build_weighted_matrix(visits), f"{folder}/user_item", CELL_KEY_COLUMNS
            )
            SimilarityMatrix.of(build_user_baskets(weights, max_narrow)).save(
                f"{folder}/item_similarity"
            )

        run_concurrently(
            visits.sparkSession,
            save_weights_and_similarity,
            lambda: AttributeModel.train(visits, catalog).save(folder),
        )
        return cls.load(visits.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> HybridMatrices:
        """Load saved matrices."""
        components = run_concurrently(
            spark,
            lambda: read_stored(spark, f"{folder}/user_item"),
            lambda: SimilarityMatrix.load(spark, f"{folder}/item_similarity"),
            lambda: AttributeModel.load(spark, folder),
        )
        return cls(*components)

    def model(self, top_n: int = HYBRID_TOP_N) -> HybridModel:
        """Build a ``HybridModel`` with ``top_n`` neighbours per item."""
        top_neighbors = self.similarity.heads(top_n, WEIGHTED_DECIMALS)
        return HybridModel.from_neighbors(
            pad_neighbors(top_neighbors, self.weights, top_n),
            self.labels.catalog,
            top_n,
        )

    def weights_of(self, users: DataFrame) -> DataFrame:
        """Return user-item matrix rows for each ``user_id`` in ``users``. Small batches read only matching pages."""
        return filter_by_keys(self.weights, users, "user_id")

    def familiarity(self, requests: DataFrame) -> DataFrame:
        """For each request, count the user's weighted items (``n_history``) and the seeds among them (``n_familiar``).

        ``familiar_weight`` is the total weight of those seeds. Duplicate seeds are counted once.
        """
        histories = materialize(self.weights_of(requests))
        history_lengths = prepare_skew_join_lookup(
            histories.groupBy("user_id").agg(F.count("*").alias("n_history"))
        )
        familiar_seed_stats = (
            requests.select(
                "query_id",
                "user_id",
                F.explode(F.array_distinct("item_ids")).alias("item_id"),
            )
            .join(histories, CELL_KEY_COLUMNS)
            .groupBy("query_id")
            .agg(
                F.count("*").alias("n_familiar"),
                F.sum("weight").alias("familiar_weight"),
            )
        )
        request_stats = (
            requests.select("query_id", "user_id")
            .join(history_lengths, "user_id", "left")
            .drop("user_id")
        )
        return request_stats.join(familiar_seed_stats, "query_id", "left").fillna(0)

    def target_similarity(self, cases: DataFrame) -> DataFrame:
        """Add the target's cosine similarity to the last seed, and its maximum over all seeds, to each test case."""
        seed_similarities = self.similarity.lookup(
            explode_seeds(cases, F.col("target").alias("neighbor_id"))
        )
        last_similarity = F.max_by("similarity", "seed_pos")
        best_similarity = F.max("similarity")
        similarity_stats = seed_similarities.groupBy("query_id").agg(
            last_similarity.alias("last_similarity"),
            best_similarity.alias("best_similarity"),
        )
        return cases.join(similarity_stats, "query_id")

    def summary(self) -> DataFrame:
        """Return each matrix's dense shape (``n_rows``, ``n_cols``) and non-zero count (``n_nonzero``)."""
        (n_users, n_items, n_weights), n_similarities, (n_labels, n_label_pairs) = (
            run_concurrently(
                self.weights.sparkSession,
                self.weights.selectExpr(
                    "count(DISTINCT user_id)",
                    "count(DISTINCT item_id)",
                    "count_if(weight > 0)",
                ).first,
                self.similarity.n_nonzero,
                self.labels.combined.selectExpr(
                    "count(DISTINCT row_label)", "count(*)"
                ).first,
            )
        )
        shapes = [
            ("user_item", n_users, n_items, n_weights),
            ("item_similarity", n_items, n_items, n_similarities),
            ("combined_labels", n_labels, n_labels, n_label_pairs),
        ]
        schema = "matrix_name string, n_rows long, n_cols long, n_nonzero long"
        return literal_table(self.weights.sparkSession, shapes, schema)
