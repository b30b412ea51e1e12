"""Arrays are exploded and aggregated within a partition, so their elements are not shuffled even without broadcasts."""

import re

import pytest

from clicktrail.models import neighborhood
from clicktrail.models.attribute import AttributeModel
from clicktrail.models.reranker import Reranker
from clicktrail.operators.graph import random_walk_neighbors
from clicktrail.session import configured
from tests.support import physical_plan, requests_table


@pytest.fixture
def requests(spark):
    return requests_table(spark, [[1], [1, 3]])


def shuffle_key_counts(first_key, df):
    """Return the distinct key counts of shuffles whose leading key is ``first_key``, with auto-broadcast disabled."""
    with configured(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(df.select("*"))
    return {
        keys.count("#")
        for keys in re.findall(rf"Exchange hashpartitioning\(({first_key}#.*?)\)", plan)
    }


def test_reranker_aggregates_candidates_locally(site, requests):
    model = Reranker.train(site.clean, site.catalog, n_neighbors=5)
    assert shuffle_key_counts("query_id", model.answer(requests)) == {1}


def test_attribute_model_aggregates_candidates_locally(site, requests):
    assert shuffle_key_counts(
        "query_id", AttributeModel.train(site.clean, site.catalog).recommend(requests)
    ) == {1}


def ring_neighbors_table(spark):
    """Build a ring of nine items, each with the next two as its neighbors."""
    return spark.range(18).selectExpr(
        "id % 9 item_id", "(id + 1 + id div 9) % 9 neighbor_id", "0.5D similarity"
    )


def test_random_walk_aggregates_transitions_locally(spark):
    assert shuffle_key_counts(
        "item_id", random_walk_neighbors(ring_neighbors_table(spark))
    ) == {1}


def test_similarities_are_summed_locally_except_for_very_long_histories(
    spark, monkeypatch
):
    histories = spark.range(5).selectExpr("nullif(id div 3, 0) user_id", "id item_id")
    args = (
        histories,
        "user_id",
        ring_neighbors_table(spark),
        spark.range(9).toDF("item_id"),
    )
    local_result = neighborhood.recommend_by_summed_similarity(*args)
    assert shuffle_key_counts("user_id", local_result) == {1}
    monkeypatch.setattr(neighborhood, "_SHORT_HISTORY", 2)
    expected = {(None, 1, 3, 1.0), (None, 2, 4, 0.5), (1, 1, 5, 1.0), (1, 2, 6, 0.5)}
    for actual in (
        local_result.collect(),
        neighborhood.recommend_by_summed_similarity(*args).collect(),
    ):
        assert len(actual) == 4 and set(actual) == expected
