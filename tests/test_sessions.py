import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktrail import InputError
from clicktrail.operators.sessions import (
    SESSION,
    clean_visits,
    compact_visits,
    session_sequences,
    sessionize,
    summarize_sessions,
    transition_counts,
    with_next_value,
    with_positions,
)
from clicktrail.sources.tables import literal_table
from tests.support import physical_plan, rows, visits_table

SESSION_GAP = 10

visit_logs = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 2, None]),
        st.sampled_from([1, 2, 3, 4, None]),
        st.integers(-60, 60),
    ),
    min_size=30,
    max_size=60,
)


def sequences(visits, **options):
    return rows(
        session_sequences(clean_visits(visits, **options)), *SESSION, "item_ids"
    )


def reference_sequences(log, min_items):
    valid_visits = sorted(
        (visit for visit in log if None not in visit),
        key=lambda visit: (visit[0], visit[2]),
    )
    sessions = {}
    for user, visits in itertools.groupby(valid_visits, key=lambda visit: visit[0]):
        session_id, prev_ts = 0, None
        for _, item, ts in visits:
            session_id += prev_ts is not None and ts - prev_ts >= SESSION_GAP
            prev_ts = ts
            sessions.setdefault((user, session_id), {}).setdefault(item)
    return [
        (*key, list(items))
        for key, items in sessions.items()
        if len(items) >= min_items
    ]


def test_small_site_session_sequences(site):
    expected = [
        (1, 0, [1, 2, 3]),
        (1, 2, [5, 2]),
        (2, 0, [1, 2]),
        (3, 0, [4, 3, 99]),
        (9, 0, [1, 4]),
    ]
    assert sequences(site.visits) == expected


def test_sessionize_assigns_gaps_and_session_ids(site):
    sessionized = sessionize(site.visits).filter("user_id = 1")
    assert rows(
        sessionized, "event_seq", "gap_seconds", "new_session", "session_id"
    ) == [
        (1, None, False, 0),
        (2, 60, False, 0),
        (3, 60, False, 0),
        (4, 28_799, False, 0),
        (5, 28_800, True, 1),
        (6, 42_281, True, 2),
        (7, 0, False, 2),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(visit_logs, st.integers(1, 3))
def test_clean_visits_matches_reference_implementation(spark, log, min_items):
    visits = visits_table(spark, log).repartition(3)
    assert sequences(
        visits, gap=SESSION_GAP, min_items=min_items
    ) == reference_sequences(log, min_items)


@settings(max_examples=5, deadline=None, database=None)
@given(visit_logs)
def test_compacted_visits_merge_with_later_visits(spark, log):
    visits = visits_table(spark, log)
    merged = compact_visits(visits.filter("event_seq <= 25"), SESSION_GAP).unionByName(
        visits.filter("event_seq > 25")
    )
    assert sequences(merged, gap=SESSION_GAP) == reference_sequences(log, 2)


def test_redelivered_visits_are_deduplicated(site):
    with_duplicates = site.visits.union(
        site.visits.withColumn("event_seq", F.col("event_seq") + 100)
    )
    assert rows(clean_visits(with_duplicates)) == rows(site.clean)


def test_deduplication_keeps_extra_columns_from_first_visit(spark):
    visits = visits_table(spark, [(1, 1, 0, None), (1, 1, 1, 9.0), (1, 2, 2, 3.0)])
    clean = clean_visits(
        visits.withColumn("utm.tags", F.create_map(F.lit("seq"), "event_seq"))
    )
    assert rows(clean, "item_id", "interaction", "`utm.tags`") == [
        (1, None, {"seq": 1}),
        (2, 3.0, {"seq": 3}),
    ]


def test_transitions_stay_within_sessions(site):
    assert rows(transition_counts(site.clean)) == [
        (1, 2, 2),
        (1, 4, 1),
        (2, 3, 1),
        (3, 99, 1),
        (4, 3, 1),
        (5, 2, 1),
    ]


def test_error_reports_missing_column_name(site):
    with pytest.raises(InputError, match="lacks the required column.*unix_ts"):
        clean_visits(site.visits.drop("unix_ts"))


def test_count_prunes_unused_columns(spark, data_dir):
    visits = spark.read.parquet(f"{data_dir}/sf0.001/visits.parquet")
    plan = physical_plan(clean_visits(visits).groupBy("item_id").count())
    assert "IsNotNull(user_id)" in plan
    assert not any(
        token in plan
        for token in ("event_seq", "interaction", "received_at", "SortAggregate")
    )


def test_first_visits_and_exits_avoid_sort_aggregate(spark, data_dir):
    clean = clean_visits(spark.read.parquet(f"{data_dir}/sf0.001/visits.parquet"))
    assert "SortAggregate" not in physical_plan(clean) + physical_plan(
        summarize_sessions(clean)
    )


@pytest.mark.parametrize("time", [-62_135_596_800, -1, 253_402_300_798, 2**61])
@pytest.mark.parametrize("event_seq", ["event_seq", "struct('file', event_seq)"])
def test_event_seq_breaks_ties_across_full_int64_range(spark, time, event_seq):
    min_seq, max_seq = -(2**63), 2**63 - 1
    ordered = [
        (time, -1),
        (time, 0),
        (time, max_seq - 1),
        (time, max_seq),
        (time + 1, min_seq),
        (time + 1, min_seq + 1),
    ]
    log = [
        (user, item, *visit, position)
        for user, (earlier, later) in enumerate(itertools.pairwise(ordered))
        for item, visit, position in [(9, later, 2), (9, earlier, 1), (8, later, 2)]
    ]
    visits = literal_table(
        spark,
        log,
        "user_id long, item_id long, unix_ts long, event_seq long, place int",
    )
    clean = clean_visits(visits.withColumn("event_seq", F.expr(event_seq)))
    assert rows(clean, "item_id", "place") == [(8, 2)] * 5 + [(9, 1)] * 5
    assert rows(summarize_sessions(clean), "entry_item", "exit_item") == [(9, 8)] * 5


def test_positions_and_next_values_continue_across_hour_boundaries(spark):
    """Timestamps straddle hour boundaries, often tie, skip hours and start before the Unix epoch."""
    rng = random.Random(0)
    timestamps = [
        3600 * hour + second
        for hour in (-3, -2, 0, 1, 5, 20, 21)
        for second in (-1, 0, 1)
    ]
    clean = clean_visits(
        visits_table(
            spark, [(item % 4, item, rng.choice(timestamps)) for item in range(200)]
        )
    )
    expected = [
        (item, position, next_item)
        for *_, items in rows(session_sequences(clean))
        for position, (item, next_item) in enumerate(
            itertools.pairwise([*items, None]), start=1
        )
    ]
    actual = with_next_value(with_positions(clean), SESSION, "item_id", "next_id")
    assert rows(actual, "item_id", "pos", "next_id") == sorted(expected)
