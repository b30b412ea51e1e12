import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clicktrail.operators import statistics, traffic
from clicktrail.operators.audit import audit_inputs
from clicktrail.operators.dimensions import build_item_catalog
from clicktrail.operators.ranking import rank_within, top_k
from clicktrail.operators.sessions import clean_visits, summarize_sessions
from tests.small_site import ITEMS, EXPECTED_REPORT
from tests.support import items_table, physical_plan, rows, sessions_table


def test_headline_report(site):
    sessions = summarize_sessions(site.clean)
    assert rows(statistics.headline_report(sessions, site.catalog, site.directory)) == [
        EXPECTED_REPORT
    ]


def test_rankings(site):
    sessions = summarize_sessions(site.clean)
    counts = statistics.item_visit_counts(site.clean)
    assert rows(statistics.exit_category_counts(sessions, site.catalog)) == [
        ("dj", 3, 1),
        ("flirt", 1, 2),
    ]
    countries = statistics.country_avg_visits(sessions, site.directory)
    assert rows(countries) == [("Japan", 1, 3, 3.0, 2), ("USA", 2, 7, 3.5, 1)]
    top_items = statistics.top_item_per_category(counts, site.catalog)
    assert rows(top_items) == [("dance", 1, 3), ("dj", 2, 3), ("flirt", 4, 2)]
    ascending = rows(
        statistics.items_by_visits(counts, site.catalog), "category", "pos", "item_id"
    )
    assert [item for _, _, item in ascending] == [5, 1, 3, 2, 4]


@pytest.mark.parametrize(
    "lengths, bins",
    [([], 10), ([2, 2], 10), ([3], 3), ([2, 3, 7, 12, 12], 10), ([2, 5, 9], 4)],
)
def test_histogram_matches_numpy(spark, lengths, bins):
    clean = clean_visits(sessions_table(spark, [range(length) for length in lengths]))
    _, lower, upper, counts = zip(
        *rows(statistics.session_length_histogram(summarize_sessions(clean), bins))
    )
    expected_counts, edges = np.histogram(lengths, bins)
    assert list(counts) == list(expected_counts)
    assert [*lower, upper[-1]] == pytest.approx(edges)


def test_reports_return_default_rows_for_empty_log(site):
    visits = site.visits.limit(0)
    clean = site.clean.limit(0)
    report = statistics.headline_report(
        summarize_sessions(clean), site.catalog, site.directory
    )
    assert rows(report) == [(0, 0, *[None] * 5)]
    assert rows(
        traffic.country_category_totals(clean, site.catalog, site.directory)
    ) == [("all", None, None, 0, 0, 0)]
    assert rows(traffic.session_gap_sweep(visits, [60, 90])) == [
        (60, 0, 0, None, None),
        (90, 0, 0, None, None),
    ]
    assert rows(audit_inputs(visits, site.items, site.users), "n") == [(0,)] * 11


def test_catalog_deduplicates_items(spark):
    assert rows(build_item_catalog(items_table(spark, ITEMS * 2))) == ITEMS


def test_conflicting_items_fail_even_if_only_ids_are_read(spark):
    items = items_table(spark, [*ITEMS, (1, "dance", "brown", None)])
    with pytest.raises(PySparkException, match="item_id 1 has conflicting rows"):
        build_item_catalog(items).select("item_id").collect()


def test_missing_attribute_warns_and_defaults_to_null(site):
    with pytest.warns(UserWarning, match="no eyes column"):
        assert (
            rows(build_item_catalog(site.items.drop("eyes")), "eyes") == [(None,)] * 6
        )


@pytest.fixture
def lopsided(spark):
    """Yield 3,000 rows in three groups, heavily skewed toward the null group."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.range(3000).withColumn(
        "group", F.when(F.col("id") < 10, F.col("id") % 2)
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_are_contiguous_across_range_partitions(lopsided):
    ranked = rows(rank_within(lopsided, ["group"], [F.desc("id")]), "id", "rank")
    assert ranked == [
        (row_id, (11 - row_id) // 2 if row_id < 10 else 3000 - row_id)
        for row_id in range(3000)
    ]


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_with_small_and_large_k(lopsided, k):
    top_rows = top_k(lopsided, ["group"], ["id"], k).filter("group IS NULL")
    assert rows(top_rows, "rank", "id") == [
        (rank, rank + 9) for rank in range(1, k + 1)
    ]


def test_top_k_limits_rows_before_shuffle(lopsided):
    assert "row_number(), 3, Partial" in physical_plan(
        top_k(lopsided, ["group"], ["id"], 3)
    )
