"""Learning-to-rank model that re-ranks the hybrid model's candidates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.models.hybrid import HYBRID_TOP_N
from clicktrail.models.logistic import LogisticModel
from clicktrail.operators.dimensions import get_attribute_columns
from clicktrail.operators.evaluation import holdout_cases
from clicktrail.operators.ranking import top_k
from clicktrail.operators.requests import group_into_answers, explode_seeds
from clicktrail.operators.sessions import session_sequences
from clicktrail.operators.similarity import padded_neighbors, build_binary_matrix
from clicktrail.operators.statistics import item_visit_counts
from clicktrail.partitioning import prepare_skew_join_lookup, repartition_for_fanout
from clicktrail.session import run_concurrently
from clicktrail.sources.scratch import materialize
from clicktrail.sources.tables import read_stored, write_table

FEATURES = (
    "place",
    "votes",
    "n_seeds",
    "mean_similarity",
    "top_similarity",
    "recent_similarity",
    "likeness",
    "popularity",
)

# Sum features as decimals so that identical seeds get identical scores regardless of summation order.
_EXACT_DECIMAL_TYPE = "decimal(8,7)"


def _build_neighbor_features(
    clean: DataFrame, catalog: DataFrame, n_neighbors: int
) -> DataFrame:
    """Return the hybrid model's neighbours with attribute similarity (``likeness``) and neighbour visit counts."""
    attributes = get_attribute_columns(catalog)
    item_labels = catalog.select("item_id", F.array(*attributes).alias("labels"))
    label_matches = F.filter(
        F.zip_with("labels", "neighbor_labels", lambda left, right: left == right),
        lambda is_match: is_match,
    )
    return materialize(
        padded_neighbors(build_binary_matrix(clean), n_neighbors)
        .join(item_labels, "item_id")
        .join(item_labels.toDF("neighbor_id", "neighbor_labels"), "neighbor_id", "left")
        .join(
            item_visit_counts(clean).toDF("neighbor_id", "visit_count"), "neighbor_id"
        )
        .withColumn(
            "likeness",
            F.coalesce(F.array_size(label_matches), F.lit(0)) / len(attributes),
        )
        .drop("labels", "neighbor_labels")
    )


def _candidates(requests: DataFrame, neighbor_features: DataFrame) -> DataFrame:
    """Generate each request's candidates with their ``FEATURES``; ``place`` is the log of the hybrid model's rank."""
    seeds = explode_seeds(requests.withColumn("length", F.size("item_ids")), "length")
    neighbor_struct = F.struct(
        "neighbor_id", "neighbor_rank", "similarity", "likeness", "visit_count"
    )
    neighbor_lists = prepare_skew_join_lookup(
        neighbor_features.groupBy("item_id").agg(
            F.collect_list(neighbor_struct).alias("links")
        )
    )
    # Add each seed as its own neighbour with rank 0, so seeds can be filtered out without a join on all candidates.
    seed_marker = (
        F.col("links")[0]
        .withField("neighbor_id", F.col("item_id"))
        .withField("neighbor_rank", F.lit(0))
    )
    votes = repartition_for_fanout(
        seeds.join(neighbor_lists, "item_id"),
        "query_id",
        n_rows=seeds.count() * HYBRID_TOP_N,
    )
    votes = votes.select(
        "query_id",
        "length",
        "seed_pos",
        F.inline(F.concat("links", F.array(seed_marker))),
    )
    recent_similarity = F.col("similarity") / (F.col("length") - F.col("seed_pos"))
    return (
        votes.groupBy("query_id", F.col("neighbor_id").alias("item_id"))
        .agg(
            F.min(
                F.shiftleft(F.col("seed_pos").cast("long"), 32) + F.col("neighbor_rank")
            ).alias("first_seen"),
            F.log(F.count("*")).alias("votes"),
            F.log(F.max("length")).alias("n_seeds"),
            (
                F.sum(F.col("similarity").cast(_EXACT_DECIMAL_TYPE)).cast("double")
                / F.max("length")
            ).alias("mean_similarity"),
            F.max("similarity").alias("top_similarity"),
            F.max(recent_similarity).alias("recent_similarity"),
            F.max("likeness").alias("likeness"),
            F.log(F.max("visit_count")).alias("popularity"),
            F.min("neighbor_rank").alias("best_rank"),
        )
        .filter("best_rank > 0")
        .withColumn(
            "place",
            F.log(
                F.row_number().over(
                    Window.partitionBy("query_id").orderBy("first_seen")
                )
            ),
        )
    )


@dataclass(frozen=True)
class Reranker:
    """Neighbour features and a logistic model that predicts which candidate is visited next."""

    links: DataFrame
    ranking: LogisticModel

    @classmethod
    def train(
        cls,
        clean: DataFrame,
        catalog: DataFrame,
        n_neighbors: int = HYBRID_TOP_N,
        holdout_fraction: float = 0.2,
    ) -> Reranker:
        """Train on materialized, cleaned visits.

        A session increases the similarity between its own items, which would leak its target. The ranker is
        therefore fitted on the latest ``holdout_fraction`` of visits, using neighbours computed from earlier visits.
        """

        def fit_ranker() -> LogisticModel:
            split_ts = clean.agg(
                F.percentile_approx("unix_ts", 1 - holdout_fraction)
            ).first()[0]
            is_before_split = F.col("unix_ts") < F.lit(split_ts)
            cases = holdout_cases(session_sequences(clean.filter(~is_before_split)))
            examples = (
                _candidates(
                    cases,
                    _build_neighbor_features(
                        clean.filter(is_before_split), catalog, n_neighbors
                    ),
                )
                .join(cases.select("query_id", "target"), "query_id")
                .withColumn("chosen", F.col("item_id") == F.col("target"))
                .withColumn(
                    "winnable", F.bool_or("chosen").over(Window.partitionBy("query_id"))
                )
            )
            return LogisticModel.fit(examples.filter("winnable"), FEATURES, "chosen")

        return cls(
            *run_concurrently(
                clean.sparkSession,
                lambda: _build_neighbor_features(clean, catalog, n_neighbors),
                fit_ranker,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Reranker:
        """Load a saved model."""
        return cls(
            read_stored(spark, f"{folder}/links"),
            LogisticModel.load(spark, f"{folder}/ranking"),
        )

    def save(self, folder: str) -> None:
        """Save the neighbour features and the ranking model."""
        write_table(self.links, f"{folder}/links")
        self.ranking.save(self.links.sparkSession, f"{folder}/ranking")

    def answer(self, requests: DataFrame, top_n: int = 5) -> DataFrame:
        """Return a ``recommended`` array of the ``top_n`` highest-scoring items for each request with candidates."""
        order = [self.ranking.log_odds().desc(), "place"]
        return group_into_answers(
            top_k(
                _candidates(requests, self.links),
                ["query_id"],
                order,
                top_n,
                "rec_rank",
            )
        )
