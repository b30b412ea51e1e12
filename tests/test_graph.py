import itertools
import random

import numpy as np
import pytest

from clicktrail.operators.graph import connected_components, page_rank, shortest_hops
from clicktrail.sources.tables import literal_table
from tests.support import rows

CYCLE = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 5)]


@pytest.mark.parametrize(
    "edges",
    [CYCLE, [*CYCLE, (2, 3, 1), (1, 4, 2), (5, 4, 1)]],
    ids=["closed", "dead ends"],
)
def test_page_rank_matches_dense_power_iteration(spark, edges):
    n_nodes = max(max(edge[:2]) for edge in edges) + 1
    weights = np.zeros((n_nodes, n_nodes))
    for source, target, n in edges:
        weights[source, target] = n
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(n_nodes, 1 / n_nodes)
    for _ in range(7):
        scores = 0.15 / n_nodes + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    actual = page_rank(
        literal_table(spark, edges, "item_id long, next_id long, n long"), iterations=7
    )
    assert dict(rows(actual)) == pytest.approx(dict(enumerate(scores)), rel=1e-12)


def test_connected_components_handles_long_chains_with_random_ids(spark):
    nodes = random.Random(2).sample(range(300), 300)
    chains = [nodes[:250], nodes[250:299], nodes[299:]]
    pairs = [sorted(pair) for chain in chains for pair in itertools.pairwise(chain)]
    edges = literal_table(spark, pairs, "item_a long, item_b long")
    actual = connected_components(spark.range(300).toDF("item_id"), edges)
    assert rows(actual) == sorted(
        (node, min(chain), len(chain)) for chain in chains for node in chain
    )


def test_shortest_hops_respects_edge_direction_and_max_hops(spark):
    edges = [(1, 3), (2, 3), (2, 4), (3, 4), (3, 5), (5, 6), (7, 1)]
    neighbors = literal_table(spark, edges, "item_id long, neighbor_id long")
    reachable = shortest_hops(spark.range(1, 3).toDF("item_id"), neighbors, max_hops=2)
    assert rows(reachable) == [(1, 0, 1), (2, 0, 2), (3, 1, 1), (4, 1, 2), (5, 2, 1)]
