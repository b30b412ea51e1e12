"""Memory-based recommenders using summed item similarity and next-item transition counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.requests import (
    explode_answers,
    top_n_by_score,
    take_unseen_items,
    serve_from_shortlists,
    explode_seeds,
    build_shortlists,
)
from clicktrail.partitioning import prepare_skew_join_lookup, repartition_for_fanout
from clicktrail.sources.scratch import materialize, materialize_all

# Histories with up to this many items are aggregated in one task; longer ones are spread across tasks.
_SHORT_HISTORY = 10_000


def recommend_by_summed_similarity(
    histories: DataFrame,
    key: str,
    neighbors: DataFrame,
    catalog: DataFrame,
    top_n: int = 5,
) -> DataFrame:
    """For each ``key``, recommend the unseen catalog items with the highest total similarity to its history.

    ``histories`` has one row per ``key`` and distinct ``item_id``, such as a request's seeds or a user's full history.
    """
    neighbor_lists = (
        neighbors.join(
            catalog.select(F.col("item_id").alias("neighbor_id")), "neighbor_id"
        )
        .groupBy("item_id")
        .agg(
            F.collect_list(
                F.struct(F.col("neighbor_id").alias("item_id"), "similarity")
            ).alias("votes")
        )
    )
    # Emit each history item with a null similarity to flag it as seen without a second join.
    seen_marker = F.array(
        F.struct("item_id", F.lit(None).cast("double").alias("similarity"))
    )

    def rank_candidates(history_neighbors: DataFrame) -> DataFrame:
        scores = (
            history_neighbors.select(
                key, F.inline(F.coalesce(F.concat(seen_marker, "votes"), seen_marker))
            )
            .groupBy(key, "item_id")
            .agg(
                F.sum("similarity").alias("score"),
                F.bool_or(F.col("similarity").isNull()).alias("seen"),
            )
        )
        return top_n_by_score(scores.filter(~F.col("seen")), key, top_n)

    neighbor_lists, history_lengths = materialize_all(
        neighbor_lists, histories.groupBy(F.col(key).alias("owner")).count()
    )
    n_history_rows, max_length = (
        history_lengths.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_votes = n_history_rows * (
        1 + (neighbor_lists.agg(F.max(F.size("votes"))).first()[0] or 0)
    )
    if max_length <= _SHORT_HISTORY:
        return rank_candidates(
            repartition_for_fanout(
                histories.join(neighbor_lists, "item_id", "left"), key, n_rows=n_votes
            )
        )
    is_long = F.col(key).eqNullSafe(F.col("owner")) & (F.col("count") > _SHORT_HISTORY)
    short_histories, long_histories = (
        histories.join(history_lengths, is_long, how).join(
            neighbor_lists, "item_id", "left"
        )
        for how in ("anti", "semi")
    )
    return rank_candidates(
        repartition_for_fanout(short_histories, key, n_rows=n_votes)
    ).union(rank_candidates(long_histories))


def recommend_by_next_item(
    requests: DataFrame, transitions: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Recommend unseen catalog items that most often follow ``anchor_id``, the last seed with outgoing transitions."""
    transition_counts = materialize(
        transitions.select(
            F.col("item_id").alias("anchor_id"), F.col("next_id").alias("item_id"), "n"
        )
    )
    totals = prepare_skew_join_lookup(
        transition_counts.groupBy("anchor_id").agg(F.sum("n").alias("total"))
    )
    anchors = (
        explode_seeds(requests)
        .withColumnRenamed("item_id", "anchor_id")
        .join(totals, "anchor_id")
        .groupBy("query_id")
        .agg(
            F.max_by("anchor_id", "seed_pos").alias("anchor_id"),
            F.max_by("total", "seed_pos").alias("total"),
        )
    )
    catalog_transitions = transition_counts.join(catalog, "item_id", "left_semi")
    answers = serve_from_shortlists(
        requests,
        top_n,
        lambda depth: build_shortlists(
            catalog_transitions, ["anchor_id"], [F.desc("n"), "item_id"], depth
        ),
        lambda request_batch, shortlists: request_batch.join(anchors, "query_id").join(
            shortlists, "anchor_id"
        ),
    ).withColumn("recommended", take_unseen_items("shortlist", top_n))
    return (
        explode_answers(answers, "anchor_id", "total")
        .join(transition_counts, ["anchor_id", "item_id"])
        .select(
            "query_id",
            "rec_rank",
            "item_id",
            "anchor_id",
            (F.col("n") / F.col("total")).alias("probability"),
        )
    )
