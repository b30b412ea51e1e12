"""Algorithms on item graphs built from transitions and neighbor lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.numbers import rank_key
from clicktrail.operators.ranking import top_k
from clicktrail.operators.requests import SCORE_DECIMALS
from clicktrail.partitioning import prepare_skew_join_lookup, repartition_for_fanout
from clicktrail.sources.scratch import materialize, materialize_and_release
from clicktrail.sources.tables import literal_table

# Maximum number of iterations chained in one query plan before checkpointing.
_CHECKPOINT_INTERVAL = 5


def _build_edges_with_hub(transitions: DataFrame) -> DataFrame:
    """Build ``source`` to ``target`` edges with transition probability ``share``, adding a virtual hub with a null id.

    The hub links uniformly to all items, and receives a copy of each edge into a dangling node (no outgoing edges).
    """
    outflow = prepare_skew_join_lookup(
        transitions.groupBy("item_id").agg(F.sum("n").alias("outflow"))
    )
    items = transitions.select(
        F.explode(F.array("item_id", "next_id")).alias("target")
    ).distinct()
    item_edges = transitions.join(outflow, "item_id").select(
        "item_id", "next_id", F.col("n") / F.col("outflow")
    )
    hub_edges = items.select(
        F.lit(None), "target", F.try_divide(F.lit(1), items.agg(F.count("*")).scalar())
    )
    edges = materialize(item_edges.union(hub_edges).toDF("source", "target", "share"))
    edges_to_dangling = edges.join(
        outflow, F.col("target") == F.col("item_id"), "left_anti"
    )
    hub_self_loop = literal_table(
        edges.sparkSession,
        [(None, None, 0.0)],
        "source long, target long, share double",
    )
    return edges.union(
        materialize(
            edges_to_dangling.withColumn("target", F.lit(None)).union(hub_self_loop)
        )
    )


def page_rank(
    transitions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each item in the graph of ``item_id`` to ``next_id`` edges weighted by ``n``.

    Dangling nodes distribute their score uniformly over all items. A virtual hub accumulates their scores and
    redistributes them with the teleport term, so each iteration needs one join and no separate global aggregate.
    """
    edges = _build_edges_with_hub(materialize(transitions))
    is_from_hub = F.col("source").isNull()
    contribution = F.col("share") * (
        damping * F.col("score") + F.when(is_from_hub, 1 - damping).otherwise(0.0)
    )
    scores = (
        edges.filter(is_from_hub)
        .groupBy("target")
        .sum("share")
        .toDF("item_id", "score")
    )
    checkpoint = scores
    for iteration in range(1, iterations + 1):
        scored_edges = scores.join(edges, F.col("item_id").eqNullSafe(F.col("source")))
        scores = (
            scored_edges.groupBy("target")
            .agg(F.sum(contribution))
            .toDF("item_id", "score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = checkpoint = materialize_and_release(scores, checkpoint)
    return scores.dropna(subset="item_id")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Apply one large-star and one small-star step to edges directed from a ``high`` id to a ``low`` id."""
    min_ids = prepare_skew_join_lookup(
        edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("lowest"))
    )
    large_star_edges = edges.join(min_ids, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )
    min_ids = prepare_skew_join_lookup(
        large_star_edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    return (
        large_star_edges.join(min_ids, "high")
        .select(
            F.explode(F.array("high", "low")).alias("high"),
            F.col("lowest").alias("low"),
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star center or a leaf with a single edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == "high").alias("up"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("up") > 0) & (F.col("all") > 1)).isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the lowest id in its connected component.

    Roots have no row of their own. Edges are contracted to stars as in Kiveris et al., "Connected components
    in MapReduce and beyond" (2014), which converges in few iterations even on long chains.
    """
    edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = materialize(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    )
    while not _is_star_forest(edges):
        edges = materialize_and_release(_contract_edges(edges), edges)
    return edges.toDF("node", "root")


def connected_components(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``item_id`` with its ``cluster_id`` (the lowest id in its component) and ``cluster_size``.

    ``edges`` holds undirected ``item_a``, ``item_b`` pairs.
    """
    node_roots = find_component_roots(edges.select("item_a", "item_b")).toDF(
        "high", "low"
    )
    clusters = items.join(
        node_roots.withColumnRenamed("high", "item_id"), "item_id", "left"
    ).select("item_id", F.coalesce("low", "item_id").alias("cluster_id"))
    leaf_counts = prepare_skew_join_lookup(
        node_roots.groupBy(F.col("low").alias("cluster_id")).count()
    )
    return clusters.join(leaf_counts, "cluster_id", "left").select(
        "item_id",
        "cluster_id",
        (F.coalesce("count", F.lit(0)) + 1).alias("cluster_size"),
    )


def shortest_hops(sources: DataFrame, neighbors: DataFrame, max_hops: int) -> DataFrame:
    """Find the items within ``max_hops`` of any source using multi-source breadth-first search.

    Each item gets its minimum ``hops`` and the nearest source as ``start_id``, with ties broken by lowest id.
    ``neighbors`` must have bounded out-degree. Each item propagates its label once, when it is first visited.
    """
    adjacency = materialize(
        neighbors.groupBy("item_id").agg(F.collect_list("neighbor_id").alias("onward"))
    )
    visited = sources.select(
        "item_id", F.lit(0).alias("hops"), F.col("item_id").alias("start_id")
    )
    checkpoint = visited
    for hop in range(max_hops):
        if hop % _CHECKPOINT_INTERVAL == 0:
            visited = checkpoint = materialize_and_release(visited, checkpoint)
        self_loop = F.array("item_id")
        targets = F.coalesce(
            F.when(F.col("hops") == hop, F.concat(self_loop, "onward")), self_loop
        )
        hops = F.when(F.col("index") == 0, F.col("hops")).otherwise(hop + 1)
        visited = (
            visited.join(adjacency, "item_id", "left")
            .select("hops", "start_id", F.posexplode(targets).alias("index", "item_id"))
            .groupBy("item_id")
            .agg(F.min(F.struct(hops.alias("hops"), "start_id")).alias("best"))
            .select("item_id", "best.*")
        )
    return visited


def random_walk_neighbors(
    neighbors: DataFrame,
    step_weights: Sequence[float] = (1 / 2, 1 / 4, 1 / 8),
    top_n: int = 10,
) -> DataFrame:
    """Return each item's ``top_n`` neighbors by the exact visit probabilities of short random walks.

    Transition probabilities are proportional to similarity, and ``score`` is the weighted sum of the probabilities
    of being at an item after each step. Bounded out-degree in ``neighbors`` limits the walks per start item, so
    they are repartitioned by start item before the explode and aggregated within that partition.
    """
    adjacency = materialize(
        neighbors.groupBy(F.col("item_id").alias("at")).agg(
            F.collect_list(
                F.struct(F.col("neighbor_id").alias("to"), "similarity")
            ).alias("moves"),
            F.sum("similarity").alias("total"),
        )
    )
    walks = adjacency.select(F.col("at").alias("item_id"), "at").withColumns(
        {"chance": F.lit(1.0), "score": F.lit(0.0)}
    )
    n_items, max_degree = adjacency.agg(
        F.count("*"), F.coalesce(F.max(F.size("moves")), F.lit(0))
    ).first()
    # A zero-weight self-loop at index 0 carries the accumulated score forward.
    self_loop = F.array(
        F.struct(F.col("at").alias("to"), F.lit(0.0).alias("similarity"))
    )
    visit_probability = F.coalesce(
        F.sum(F.col("chance") * F.col("move.similarity") / F.col("total")), F.lit(0.0)
    )
    previous_score = F.sum(F.when(F.col("index") == 0, F.col("score")).otherwise(0.0))
    n_walks = n_items
    for weight in step_weights:
        n_walks = min(n_walks * max_degree, n_items * n_items * max_degree)
        walks = (
            repartition_for_fanout(
                walks.join(adjacency, "at", "left"), "item_id", n_rows=n_walks
            )
            .select(
                "*",
                F.posexplode(F.coalesce(F.concat(self_loop, "moves"), self_loop)).alias(
                    "index", "move"
                ),
            )
            .groupBy("item_id", F.col("move.to").alias("at"))
            .agg(
                visit_probability.alias("chance"),
                (previous_score + weight * visit_probability).alias("score"),
            )
        )
    candidates = walks.filter(F.col("at") != F.col("item_id")).withColumnRenamed(
        "at", "neighbor_id"
    )
    order = [rank_key("score", SCORE_DECIMALS).desc(), "neighbor_id"]
    ranked = top_k(candidates, ["item_id"], order, top_n, "neighbor_rank")
    return ranked.select("item_id", "neighbor_rank", "neighbor_id", "score")
