"""With skewed data and broadcast joins disabled, no single task may receive all rows of a hot key."""

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.dimensions import (
    enrich_visits,
    build_item_catalog,
    build_user_dimension,
)
from clicktrail.operators.sessions import (
    SESSION,
    clean_visits,
    sessionize,
    with_next_value,
    with_positions,
)
from clicktrail.partitioning import drop_local_duplicates
from clicktrail.session import DEFAULTS, configured
from clicktrail.sources.deliveries import parse_sessions
from tests.support import physical_plan, rows

ROWS = 60_000

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def numbers(spark):
    """Yield a range DataFrame from a SparkSession without the library's default settings."""
    plain_spark = spark.newSession()
    for key in DEFAULTS:
        plain_spark.conf.unset(key)
    with configured(plain_spark, LARGE_TABLE_CONF):
        yield plain_spark.range(0, ROWS, numPartitions=12)


@pytest.fixture
def visits(numbers):
    """Return a skewed log in which half of the rows are duplicates of one visit."""
    return numbers.selectExpr(
        "id AS event_seq",
        "if(id % 2 = 0, 7, id % 999) AS user_id",
        "if(id % 2 = 0, 0, id % 501) AS item_id",
        "if(id % 2 = 0, 5, id) AS unix_ts",
    )


def max_task_share(df):
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_sessionize_distributes_hot_user_across_tasks(visits):
    assert max_task_share(sessionize(visits)) < 0.1


def test_positions_and_next_values_distribute_long_session_across_tasks(numbers):
    clean = numbers.selectExpr(
        "7L user_id", "0L session_id", "id item_id", "id * 20 unix_ts", "id event_seq"
    )
    positions = with_positions(clean)
    next_values = with_next_value(clean, SESSION, "item_id", "next_id")
    assert max_task_share(positions) < 0.15 and max_task_share(next_values) < 0.15
    assert positions.filter("pos = item_id + 1").count() == ROWS
    assert rows(
        next_values.filter("next_id IS DISTINCT FROM item_id + 1"), "item_id", "next_id"
    ) == [(ROWS - 1, None)]


def test_clean_visits_uses_skew_join_for_hot_user(visits):
    clean = clean_visits(visits)
    clean.collect()
    assert "skew=true" in physical_plan(clean)


def test_enrich_visits_uses_skew_joins_for_both_dimensions(numbers, visits):
    catalog = build_item_catalog(
        numbers.selectExpr("id % 501 AS item_id", "'dj' AS category"), ["category"]
    )
    enriched = enrich_visits(
        visits,
        catalog,
        build_user_dimension(
            numbers.selectExpr("id % 999 AS user_id", "'USA' AS country")
        ),
    )
    assert len(enriched.collect()) == ROWS
    assert physical_plan(enriched).count("skew=true") == 2


def test_single_large_file_is_parsed_in_parallel(numbers):
    line = "if(id = 0, 'session_id,user_id,session_items', id || ',1,2')"
    assert (
        max_task_share(
            parse_sessions(
                numbers.selectExpr("'a' file_name", "id line_id", f"{line} raw_line")
            )
        )
        < 0.1
    )


def test_deduplicates_within_partitions_before_shuffle(visits):
    deduplicated = drop_local_duplicates(visits, ["user_id", "item_id", "unix_ts"])
    assert rows(deduplicated.groupBy(F.col("event_seq") % 2).count()) == [
        (0, 12),
        (1, ROWS // 2),
    ]
