"""Cleaning uses a fast path for regular users and a skew-safe path for heavy users; both give the same results."""

import itertools
import math
import random

import pytest

from clicktrail.operators import sessions
from clicktrail.operators.sessions import SESSION_GAP, clean_visits
from clicktrail.sources.tables import literal_table
from tests.support import rows


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()

    def sum_shuffle_records(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(
                plan.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else plan.plan()
            )
        n_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return n_written + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_clean_visits_shuffles_regular_users_once(spark):
    columns = (
        "id event_seq",
        "id % 20 user_id",
        "id item_id",
        f"id div 40 * {2 * SESSION_GAP} unix_ts",
    )
    assert (
        4000
        <= count_shuffled_rows(clean_visits(spark.range(4000).selectExpr(*columns)))
        < 4400
    )


@pytest.mark.parametrize("min_items", [1, 2, 3])
def test_clean_visits_matches_reference_for_heavy_and_regular_users(
    spark, monkeypatch, min_items
):
    monkeypatch.setattr(sessions, "HEAVY_VISITS", 20)
    rng = random.Random(0)
    timestamps = [n * SESSION_GAP + offset for n in range(-3, 9) for offset in (-1, 0)]
    users = [
        user
        for user, n_visits in enumerate([1, 12, 20, 21, 30])
        for _ in range(n_visits)
    ]
    events = [
        (user, rng.choice(timestamps), event_seq, rng.randrange(5))
        for event_seq, user in enumerate(users)
    ]
    expected = []
    for user, visits in itertools.groupby(sorted(events), lambda visit: visit[0]):
        user_sessions, prev_ts = [], -math.inf
        for _, ts, event_seq, item in visits:
            if ts - prev_ts >= SESSION_GAP:
                user_sessions.append({})
            user_sessions[-1].setdefault(item, event_seq)
            prev_ts = ts
        for session_id, first_visits in enumerate(user_sessions):
            if len(first_visits) >= min_items:
                expected += [
                    (user, session_id, *visit)
                    for visit in enumerate(first_visits.values(), start=1)
                ]
    visits = literal_table(
        spark, events, "user_id long, unix_ts long, event_seq long, item_id long"
    )
    clean = clean_visits(visits, min_items=min_items, positions=True)
    assert rows(clean, "user_id", "session_id", "pos", "event_seq") == expected
