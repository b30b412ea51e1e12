"""Key lookups on a sorted table must match a join while scanning only a small fraction of the table."""

import random

import pytest

from clicktrail.jobs.incremental import SimilarityStore
from clicktrail.sources import sorted_tables
from clicktrail.sources.sorted_tables import (
    MAX_FILTER_KEYS,
    filter_by_keys,
    write_sorted,
)
from clicktrail.sources.tables import literal_table
from tests.support import rows, rows_scanned, visits_table


def users_table(spark, ids):
    return literal_table(spark, [(user,) for user in ids], "user_id long")


def test_key_lookup_scans_small_fraction_of_large_matrix(spark, folder, monkeypatch):
    n_users = 1_000_000
    cells = spark.range(12 * n_users).selectExpr(
        f"id % {n_users} AS user_id", "xxhash64(id) AS item_id"
    )
    matrix = write_sorted(cells, folder, ["user_id"])
    batch = users_table(spark, random.Random(0).sample(range(n_users), 1000))
    filtered = filter_by_keys(matrix, batch, "user_id")
    monkeypatch.setattr(sorted_tables, "MAX_FILTER_KEYS", 0)
    joined = filter_by_keys(matrix, batch, "user_id")
    assert 12_000 <= rows_scanned(filtered) < 0.05 * rows_scanned(joined)
    assert rows(filtered) == rows(joined)


@pytest.mark.parametrize("n_keys", [0, 11, MAX_FILTER_KEYS - 2, MAX_FILTER_KEYS])
def test_key_lookup_matches_semi_join_for_any_key_count(spark, folder, n_keys):
    boundary_keys = [-(2**63), 2**63 - 1]
    stored_keys = [None, *boundary_keys, *range(-9000, 9000, 2), *[4] * 2000]
    lookup_keys = {*range(-5, 3 * n_keys - 5, 3), *(boundary_keys if n_keys else ())}
    table = write_sorted(users_table(spark, stored_keys), folder, ["user_id"])
    actual = filter_by_keys(
        table, users_table(spark, [None, *lookup_keys, *lookup_keys]), "user_id"
    )
    assert rows(actual) == sorted(
        (user,) for user in stored_keys if user in lookup_keys
    )


def test_small_batch_scans_small_fraction_of_similarity_store(
    spark, folder, batch_scans
):
    store = SimilarityStore(spark, folder)
    store.apply(
        0,
        spark.range(100_000).selectExpr(
            "id event_seq", "id user_id", "-id item_id", "0L unix_ts"
        ),
    )
    batch_scans.clear()
    store.apply(
        1, visits_table(spark, [(5, -90_000, 0), (90_000, -5, 0), (40_000, -40_000, 0)])
    )
    assert 0 < sum(map(rows_scanned, batch_scans)) < 2000
    assert rows(store.pairs(earlier_batch=0)) == [(-90_000, -5, 0, 2, 1.0)]
