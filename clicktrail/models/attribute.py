"""Attribute-based recommender that ranks items by the attribute values they share with the seed items."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.errors import require_columns
from clicktrail.operators.dimensions import get_attribute_columns, item_labels
from clicktrail.operators.label_search import (
    LabelIndex,
    find_top_matches,
    count_matches,
    match_score,
)
from clicktrail.operators.labels import (
    combine_matrices,
    label_counts,
    with_probabilities,
)
from clicktrail.operators.ranking import top_k
from clicktrail.operators.requests import group_into_answers, explode_seeds
from clicktrail.partitioning import prepare_skew_join_lookup, repartition_for_fanout
from clicktrail.session import run_concurrently
from clicktrail.sources.scratch import materialize, materialize_all, scratch_path
from clicktrail.sources.tables import read_stored_tables, write_tables

ATTRIBUTE_TOP_N = 5


@dataclass(frozen=True)
class AttributeModel:
    """Row-normalized label matrices and their item catalog.

    Each attribute of a seed item adds its matrix row to the request's profile. Labels share one namespace, so
    a seed with brown hair also boosts brown eyes. Non-diagonal matrices, such as those from
    ``session_label_counts``, are supported.

    A saved model uses its ``stored_index`` and serves requests without writing any data. Otherwise the index is
    built on first use and cached.
    """

    matrices: DataFrame
    catalog: DataFrame
    stored_index: LabelIndex | None = None

    @classmethod
    def train(cls, visits: DataFrame, catalog: DataFrame) -> AttributeModel:
        """Train on ``visits``, usually already cleaned, and a catalog from ``build_item_catalog``."""
        return cls(
            *materialize_all(with_probabilities(label_counts(visits, catalog)), catalog)
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> AttributeModel:
        """Load a saved model from ``directory``."""
        matrices, catalog, *index_tables = read_stored_tables(
            spark, directory, "label_matrices", "catalog", *LabelIndex._fields
        )
        return cls(matrices, catalog, LabelIndex(*index_tables))

    def save(self, directory: str) -> None:
        """Write the combined matrix and all tables needed for inference, including the label index."""
        tables = {
            "label_matrices": self.matrices,
            "combined_labels": self.combined,
            "catalog": self.catalog,
        }
        run_concurrently(
            self.catalog.sparkSession,
            lambda: write_tables(directory, **tables),
            lambda: self._index_in(directory),
        )

    @cached_property
    def index(self) -> LabelIndex:
        """The candidate items, indexed by their trained labels."""
        return self.stored_index or self._index_in(
            scratch_path(self.catalog.sparkSession, "label_index")
        )

    @property
    def combined(self) -> DataFrame:
        """The label-aligned sum of the matrices."""
        return combine_matrices(self.matrices)

    def profiles(self, requests: DataFrame) -> DataFrame:
        """Return each positive ``weight`` by request and ``label``. Duplicate seeds count once per occurrence."""
        return (
            self._label_weights(requests)
            .filter("weight > 0")
            .select("query_id", "label", "weight")
        )

    def recommend(self, requests: DataFrame, top_n: int = ATTRIBUTE_TOP_N) -> DataFrame:
        """Return ``query_id``, ``rec_rank``, ``item_id`` and ``score`` for each request with a seed in the catalog.

        Every non-seed item with a trained label is a candidate, even if it scores 0.
        """
        return find_top_matches(
            requests, self._profile_arrays(requests), self.index, self._width, top_n
        )

    def answer(self, requests: DataFrame, top_n: int = ATTRIBUTE_TOP_N) -> DataFrame:
        """Return the recommendations as one ``recommended`` array per request."""
        return group_into_answers(self.recommend(requests, top_n))

    def score(self, requests: DataFrame, pairs: DataFrame) -> DataFrame:
        """Add a ``score`` to the given (``query_id``, ``item_id``) ``pairs``, such as another model's candidates.

        Pairs are dropped if the request has no seed in the catalog or the item has no trained label.
        """
        enriched_pairs = pairs.join(
            prepare_skew_join_lookup(self._candidates()), "item_id"
        )
        enriched_pairs = enriched_pairs.join(self._profile_arrays(requests), "query_id")
        return enriched_pairs.select(
            *pairs.columns, match_score("item_labels").alias("score")
        )

    def target_ranks(self, cases: DataFrame) -> DataFrame:
        """Add ``n_candidates``, ``target_score``, ``n_above`` and ``n_tied`` to each evaluation case.

        The last three rank the target among all candidates, and are null if the target is not a candidate.
        """
        candidates = materialize(self._candidates())
        targets = (
            cases.filter(~F.array_contains("item_ids", F.col("target")))
            .select("query_id", F.col("target").alias("item_id"))
            .join(candidates, "item_id")
        )
        profiles = materialize(
            self._profile_arrays(cases)
            .join(targets, "query_id", "left")
            .select(
                "query_id",
                "labels",
                "weights",
                match_score("item_labels").alias("target_score"),
            )
        )
        score_diff = match_score("item_labels") - F.col("target_score")
        seed_corrections = (
            cases.select(
                "query_id", F.explode(F.array_distinct("item_ids")).alias("item_id")
            )
            .join(candidates, "item_id")
            .join(profiles, "query_id")
            .select(
                "query_id",
                F.lit(-1),
                -(score_diff > 0).cast("long"),
                -(score_diff == 0).cast("long"),
            )
        )
        counts = (
            count_matches(profiles, self.index, self._width)
            .union(seed_corrections)
            .groupBy("query_id")
            .agg(
                *(F.sum(name).alias(name) for name in ("n_all", "n_higher", "n_equal"))
            )
            .join(profiles.select("query_id", "target_score"), "query_id")
        )
        is_candidate = F.col("target_score").isNotNull()
        return cases.join(counts, "query_id", "left").select(
            *cases.columns,
            F.coalesce("n_all", F.lit(0)).alias("n_candidates"),
            "target_score",
            F.when(is_candidate, F.col("n_higher")).alias("n_above"),
            F.when(is_candidate, F.col("n_equal") - 1).alias("n_tied"),
        )

    def content_candidates(self, requests: DataFrame, top_n: int = 10) -> DataFrame:
        """Return the top labels associated with each seed label in the combined matrix, ordered by first occurrence."""
        top_entries = top_k(
            self.combined.filter("n > 0"),
            ["col_label"],
            [F.desc("n"), "row_label"],
            top_n,
        )
        catalog_labels = self.catalog.select(
            "item_id",
            F.posexplode(F.array(*get_attribute_columns(self.catalog))).alias(
                "key_pos", "col_label"
            ),
        )
        first_occurrences = (
            explode_seeds(requests)
            .join(
                catalog_labels.join(prepare_skew_join_lookup(top_entries), "col_label"),
                "item_id",
            )
            .groupBy("query_id", F.col("row_label").alias("label"))
            .agg(F.min(F.struct("seed_pos", "key_pos", "rank", "n")).alias("first"))
        )
        pos = F.row_number().over(Window.partitionBy("query_id").orderBy("first"))
        return first_occurrences.select(
            "query_id", pos.alias("pos"), "label", "first.n"
        )

    @property
    def _width(self) -> int:
        return len(get_attribute_columns(self.catalog))

    def _index_in(self, directory: str) -> LabelIndex:
        return LabelIndex.write(self._candidates(), self._width, directory)

    def _candidates(self) -> DataFrame:
        trained_labels = self.matrices.select(F.col("col_label").alias("label"))
        return (
            item_labels(self.catalog)
            .join(trained_labels, "label", "left_semi")
            .groupBy("item_id")
            .agg(F.sort_array(F.collect_set("label")).alias("item_labels"))
        )

    def _label_weights(self, requests: DataFrame) -> DataFrame:
        """Sum weights by request and label. A seed in the catalog with no trained labels yields a null label."""
        require_columns(requests, ["query_id", "item_ids"], "the request table")
        matrix_rows = item_labels(self.catalog).join(
            self.matrices.withColumnRenamed("row_label", "label"),
            ["attribute", "label"],
        )
        item_lookup = prepare_skew_join_lookup(
            self.catalog.select("item_id").join(matrix_rows, "item_id", "left")
        )
        seeds = explode_seeds(
            requests.withColumn("n_seeds", F.size(F.array_distinct("item_ids"))),
            "n_seeds",
        )
        return (
            repartition_for_fanout(seeds.join(item_lookup, "item_id"), "query_id")
            .groupBy("query_id", "n_seeds", F.col("col_label").alias("label"))
            .agg(F.sum("probability").alias("weight"))
        )

    def _profile_arrays(self, requests: DataFrame) -> DataFrame:
        entries = F.sort_array(
            F.collect_list(F.when(F.col("weight") > 0, F.struct("label", "weight")))
        )
        return (
            self._label_weights(requests)
            .groupBy("query_id", "n_seeds")
            .agg(entries["label"].alias("labels"), entries["weight"].alias("weights"))
        )
