"""Streaming job output must not depend on batch boundaries, interruptions or restarts."""

import os
from dataclasses import replace
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from clicktrail.functions.times import DAY, HOUR
from clicktrail.models.hybrid import HybridModel
from clicktrail.plans import live, live_sql
from clicktrail.sources.batches import KeyedTable
from clicktrail.sources.tables import VISITS_SCHEMA, literal_table
from clicktrail.streaming.boards import StreamingTopItems
from clicktrail.streaming.feeds import visit_feed
from clicktrail.streaming.ingest import StreamingUserItemMatrix, VisitIngest
from clicktrail.streaming.serving import StreamingSessionRecommendations
from clicktrail.streaming.sessions import StreamingExitCounts, StreamingSessions
from tests.support import assert_matches_sql, items_table, rows

NOON = 1000 * DAY + 12 * HOUR
ALL_TIME = 100_000 * DAY


class VisitFileSource:
    """A streaming source of visits that tests append to one file at a time."""

    def __init__(self, spark, path):
        self._spark = spark
        self.feed = visit_feed(path)
        self._count = 0

    def receive(self, received_ts, *visits):
        """Append ``(user_id, item_id, unix_ts)`` visits as one file and return the stream."""
        received_at = datetime.fromtimestamp(received_ts, timezone.utc)
        records = [
            (seq, *visit, 1.0, received_at)
            for seq, visit in enumerate(visits, start=self._count)
        ]
        self._count += len(visits)
        literal_table(self._spark, records, VISITS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.feed.path)
        return self.feed.stream(self._spark, max_files=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return VisitFileSource(spark, str(tmp_path / "inbox"))


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(live_sql) if name.startswith("STREAM_")]
)
def test_single_batch_matches_multi_batch_result(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(live, "LOG_PERIOD", ALL_TIME)
    monkeypatch.setattr(live, "LIVE_PERIOD", ALL_TIME)
    assert_matches_sql(
        getattr(live, name)(spark, awkward_dir),
        getattr(live_sql, name.upper()),
        awkward_dir,
    )


def test_backfill_processes_one_batch_per_period(spark, inbox, folder):
    for day in (0, 1, 1, 5):
        inbox.receive(NOON + day * DAY, (1, 1, NOON))
    matrix = StreamingUserItemMatrix(spark, folder).backfill(inbox.feed, period=DAY)
    assert sorted(os.listdir(f"{folder}/cells")) == [
        "changes=1",
        "changes=2",
        "snapshot=0",
    ]
    assert rows(matrix, "n_visits") == [(4,)]
    assert (
        rows(
            StreamingUserItemMatrix(spark, f"{folder}/later").backfill(
                replace(inbox.feed, since_ts=ALL_TIME)
            )
        )
        == []
    )


def test_ingest_keeps_late_visit_after_future_dated_visit(spark, inbox, folder):
    job = VisitIngest(spark, folder)
    job.catch_up(
        inbox.receive(
            NOON, (1, 1, NOON + DAY), (1, 2, NOON - DAY), (1, 3, NOON + DAY + 1)
        )
    )
    job.catch_up(
        inbox.receive(
            NOON,
            (1, 2, NOON - DAY),
            (1, 4, NOON - DAY),
            (1, 5, NOON - DAY - 1),
            (None, 6, NOON),
        )
    )
    assert rows(job.result(), "item_id") == [(1,), (2,), (4,)]
    quarantined = rows(spark.read.parquet(f"{folder}/set_aside"), "item_id", "reason")
    assert quarantined == [(3, "too early"), (5, "too late"), (6, "incomplete")]


def test_session_is_emitted_once_no_late_visit_can_change_it(spark, inbox, folder):
    job = StreamingSessions(spark, folder)
    job.catch_up(
        inbox.receive(
            NOON + 14 * HOUR, (1, 1, NOON), (1, 2, NOON + 1), (1, 3, NOON + 14 * HOUR)
        )
    )
    job.catch_up(inbox.receive(NOON + 31 * HOUR, (1, 1, NOON + 7 * HOUR)))
    assert rows(job.result()) == []

    later_ts = NOON + 4 * DAY
    stream = inbox.receive(later_ts, (2, 5, later_ts), (2, 4, later_ts))
    job.catch_up(stream)
    assert rows(job.result()) == [(1, NOON, NOON + 14 * HOUR, [1, 2, 3])]
    assert rows(job.finish(stream), "item_ids") == [([1, 2, 3],), ([5, 4],)]


def test_batch_written_before_failure_is_not_double_counted(
    spark, site, inbox, folder, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    inbox.receive(NOON, (1, 1, NOON), (1, 2, NOON))
    stream = inbox.receive(NOON + 4 * DAY, (1, 1, NOON + 4 * DAY))
    matrix = StreamingUserItemMatrix(spark, f"{folder}/matrix")
    exits = StreamingExitCounts(spark, folder, site.catalog)
    for job in (matrix, exits):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            job.catch_up(stream)
        job.catch_up(stream)
    assert rows(matrix.result(), "item_id", "n_visits") == [(1, 2), (2, 1)]
    assert rows(exits.result(), "category", "exit_count") == [("dj", 1)]


def test_late_visit_merges_earlier_and_current_sessions(spark, site, inbox, folder):
    job = StreamingSessionRecommendations(
        spark, folder, HybridModel.train(site.clean, site.catalog, 5), top_n=5
    )
    job.catch_up(
        inbox.receive(NOON + 14 * HOUR, (1, 3, NOON), (1, 1, NOON + 14 * HOUR))
    )
    assert rows(job.result()) == [(1, NOON + 14 * HOUR, [1], [2, 5, 3, 4])]
    job.catch_up(inbox.receive(NOON + 15 * HOUR, (1, 3, NOON + 7 * HOUR)))
    assert rows(job.result()) == [(1, NOON, [3, 1], [5, 99, 2, 4])]


def collect_factor_origins(job):
    return rows(job.result().filter("origin != 'trained'"), "kind", "key_id", "origin")


@pytest.mark.parametrize("length, slide", [(DAY, 6 * HOUR), (41 * HOUR, 2 * HOUR)])
def test_top_items_count_distinct_users_across_restarts_without_state_store(
    spark, inbox, folder, length, slide
):
    catalog = items_table(spark, [(item, "dj", None, None) for item in range(3)])
    rng, visitors = np.random.default_rng(0), {}
    for now in (NOON, NOON + DAY):
        visits = (
            rng.integers((0, 0, -24), (9, 3, 25), (40, 3)) * (1, 1, HOUR) + (0, 0, now)
        ).tolist()
        job = StreamingTopItems(spark, folder, catalog, length, slide)
        job.catch_up(inbox.receive(now, *visits))
        for user, item, ts in visits:
            for start in range(ts - ts % slide, ts - length, -slide):
                visitors.setdefault(start, {}).setdefault(item, set()).add(user)
    top_items = {
        start: min((-len(users), item) for item, users in items.items())
        for start, items in visitors.items()
    }
    assert rows(job.result()) == sorted(
        (start, "dj", item, -n) for start, (n, item) in top_items.items()
    )
    assert "state" not in os.listdir(f"{folder}/checkpoints/board")
