"""Popularity-based recommendations: a baseline, a fallback for short result lists, and cold-start item neighbours."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.dimensions import get_attribute_columns
from clicktrail.operators.label_search import subsets
from clicktrail.operators.ranking import top_k
from clicktrail.operators.requests import (
    group_into_answers,
    explode_answers,
    take_unseen_items,
    serve_from_shortlists,
    empty_if_null,
    build_shortlists,
)
from clicktrail.operators.statistics import item_visit_counts
from clicktrail.partitioning import prepare_skew_join_lookup
from clicktrail.sources.scratch import materialize


def _most_visited(counts: DataFrame, keys: list[str], depth: int) -> DataFrame:
    return build_shortlists(counts, keys, [F.desc("visit_count"), "item_id"], depth)


def recommend_popular(requests: DataFrame, visits: DataFrame, top_n: int) -> DataFrame:
    """Recommend the most visited items, excluding each request's seeds. Results are not limited to the catalog."""

    def serve(request_batch: DataFrame, global_shortlist: DataFrame) -> DataFrame:
        return request_batch.select(
            "query_id",
            take_unseen_items(global_shortlist.scalar(), top_n).alias("recommended"),
        )

    return serve_from_shortlists(
        requests, top_n, partial(_most_visited, item_visit_counts(visits), []), serve
    )


def fill_with_popular(
    requests: DataFrame,
    recommendations: DataFrame,
    visits: DataFrame,
    catalog: DataFrame,
    users: DataFrame,
    top_n: int,
) -> DataFrame:
    """Pad each request's recommendations to ``top_n`` catalog items and tag each with its ``origin``.

    The model's ``recommendations`` come first, then popular items in the user's country, then globally popular items.
    """
    catalog_ids = catalog.select("item_id")
    counts = materialize(
        visits.join(users, "user_id", "left")
        .groupBy("country", "item_id")
        .agg(F.count("*").alias("visit_count"))
        .join(catalog_ids, "item_id")
    )
    # Global counts are keyed by a null country.
    global_counts = counts.groupBy("item_id").agg(
        F.sum("visit_count").alias("visit_count")
    )
    counts = counts.dropna(subset="country").unionByName(
        global_counts, allowMissingColumns=True
    )

    def serve(request_batch: DataFrame, shortlists: DataFrame) -> DataFrame:
        global_top_items = take_unseen_items(
            shortlists.filter(F.col("country").isNull()).select("shortlist").scalar(),
            top_n,
        )
        enriched_requests = request_batch.join(users, "user_id", "left").join(
            shortlists, "country", "left"
        )
        return enriched_requests.select(
            "query_id",
            take_unseen_items("shortlist", top_n).alias("country"),
            global_top_items.alias("overall"),
        )

    answers = (
        serve_from_shortlists(
            requests, top_n, partial(_most_visited, counts, ["country"]), serve
        )
        .join(
            group_into_answers(recommendations.join(catalog_ids, "item_id")),
            "query_id",
            "left",
        )
        .withColumn("model", empty_if_null("recommended"))
        .withColumn(
            "recommended",
            F.slice(
                F.array_distinct(F.concat("model", "country", "overall")), 1, top_n
            ),
        )
    )
    origins = [
        F.when(F.array_contains(name, F.col("item_id")), name)
        for name in ("model", "country", "overall")
    ]
    return explode_answers(answers, F.coalesce(*origins).alias("origin"))


def cold_item_neighbors(
    visits: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """For each unvisited item, find the visited items with the most matching attributes, breaking ties by popularity.

    Only the ``top_n`` most visited items can be selected for a given combination of attribute values, so each
    unvisited item is joined to at most ``top_n`` candidates per attribute subset.
    """
    attributes = get_attribute_columns(catalog)
    patterns = [
        F.struct(
            F.array(
                *(F.col(name) if name in subset else F.lit(None) for name in attributes)
            ).alias("pattern"),
            F.lit(len(subset)).alias("n_equal"),
        )
        for subset in subsets(attributes)
        if subset
    ]
    item_patterns = (
        materialize(catalog.join(item_visit_counts(visits), "item_id", "left"))
        .select("item_id", "visit_count", F.inline(F.array(*patterns)))
        .filter(F.size(F.array_compact("pattern")) == F.col("n_equal"))
    )
    popularity_order = [F.desc("visit_count"), "neighbor_id"]
    warm_items = item_patterns.filter(
        F.col("visit_count").isNotNull()
    ).withColumnRenamed("item_id", "neighbor_id")
    matches = (
        item_patterns.filter(F.col("visit_count").isNull())
        .select("item_id", "pattern")
        .join(
            prepare_skew_join_lookup(
                top_k(warm_items, ["pattern"], popularity_order, top_n)
            ),
            "pattern",
        )
        .groupBy("item_id", "neighbor_id", "visit_count")
        .agg(F.max("n_equal").alias("n_equal"))
    )
    ranked = top_k(
        matches,
        ["item_id"],
        [F.desc("n_equal"), *popularity_order],
        top_n,
        "neighbor_rank",
    )
    return ranked.select("item_id", "neighbor_rank", "neighbor_id", "n_equal")
