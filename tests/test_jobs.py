import itertools
import pathlib
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clicktrail import InputError, ModelServer, Recommender, cli
from clicktrail.jobs.analysis import analyze, write_clean_visits
from clicktrail.jobs.end_to_end import run_all_stages
from clicktrail.jobs.incremental import SessionStore, SimilarityStore
from clicktrail.jobs.releases import ModelRegistry
from clicktrail.models.hybrid import HybridModel
from clicktrail.operators.sessions import session_sequences
from clicktrail.sources.exports import read_session_csv, write_session_lines
from tests.small_site import EXPECTED_REPORT, write_csv_files
from tests.support import (
    corrupt_files,
    simulate_partial_write,
    collect_ranked,
    requests_table,
    rows,
    visits_table,
)


def test_rerun_overwrites_clean_visits(site, folder):
    assert write_clean_visits(site.visits, folder).count() == 12
    stored = write_clean_visits(
        site.visits.filter("user_id = 9").withColumn("referrer", F.lit("mail")), folder
    )
    assert rows(stored, "pos", "item_id", "referrer") == [
        (1, 1, "mail"),
        (2, 4, "mail"),
    ]


def test_analyze_fails_on_conflicting_users_before_writing(site, folder):
    users = site.users.union(
        site.users.filter("user_id = 3").withColumn("country", F.lit("Peru"))
    )
    with pytest.raises(PySparkException, match="user_id 3 has conflicting rows"):
        analyze(site.visits, site.items, users, folder)
    assert not pathlib.Path(folder).exists()


def test_session_export_is_ordered_and_overwrites_previous_output(site, folder):
    for _ in range(2):
        write_session_lines(session_sequences(site.clean), folder)
    text = "".join(
        path.read_text() for path in sorted(pathlib.Path(folder).glob("part-*"))
    )
    assert text == "1,2,3\t3\n5,2\t2\n1,2\t2\n4,3,99\t99\n1,4\t4\n"


def test_run_all_stages_resumes_after_interruption(site, folder, monkeypatch):
    def fail_during_save(_, path):
        simulate_partial_write(f"{path}/neighbor_lists")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HybridModel, "save", fail_during_save)
        run_all_stages(site.visits, site.items, site.users, folder)
    committed_files = {
        path
        for path in pathlib.Path(folder).rglob("part-*")
        if "hybrid_model" not in path.parts
    }

    hit_rates = run_all_stages(site.visits.limit(0), site.items, site.users, folder)
    assert rows(hit_rates) == [("attribute", 5, 4, 5, 0.8), ("hybrid", 10, 5, 5, 1.0)]
    assert all(path.exists() for path in committed_files)
    assert rows(site.visits.sparkSession.read.parquet(f"{folder}/analysis/report")) == [
        EXPECTED_REPORT
    ]


def test_late_visits_extend_reorder_and_merge_stored_sessions(spark, folder):
    initial = [
        (1, 1, 0),
        (1, 2, 1),
        (1, 3, 15),
        (2, 1, 5),
        (2, 2, 6),
        (3, 1, 0),
        (3, 2, 1),
        (4, 1, 0),
        (4, 2, 1),
    ]
    visits = visits_table(
        spark, [*initial, (1, 1, 8), (2, 2, 4), (3, 1, 9), (3, 5, 18)]
    )
    store = SessionStore(spark, folder, gap=10)
    store.apply(1, visits.filter("event_seq <= 9"))
    for batch, predicate in (
        (1, "event_seq <= 9"),
        (2, "event_seq BETWEEN 10 AND 12"),
        (2, "true"),
    ):
        SessionStore(spark, folder, gap=10).apply(batch, visits.filter(predicate))
    assert rows(store.sessions()) == [
        (1, 0, [1, 2, 3], 2),
        (2, 4, [2, 1], 2),
        (3, 0, [1, 2], 1),
        (4, 0, [1, 2], 1),
    ]
    assert (4,) not in rows(spark.read.parquet(f"{folder}/changes=2"), "user_id")

    store.apply(3, visits.filter("event_seq = 13"))
    assert rows(store.sessions().filter("user_id = 3")) == [(3, 0, [1, 2, 5], 3)]


def test_session_store_prunes_partitions_unaffected_by_batch(spark, folder):
    history = [
        (1, item, 100 * period + 98 + item) for period in range(20) for item in (0, 1)
    ]
    visits = visits_table(spark, [*history, (1, 2, 2003)])
    store = SessionStore(spark, folder, gap=10, period=100)
    store.apply(1, visits.filter("unix_ts < 2000"))
    restore = corrupt_files(
        path
        for path in pathlib.Path(folder).rglob("part-*")
        if not path.parent.name.endswith("=1900")
    )
    store.apply(2, visits.filter("unix_ts >= 2000"))
    store.apply(3, visits.limit(0))
    restore()
    assert rows(store.sessions())[-2:] == [
        (1, 1898, [0, 1], 1),
        (1, 1998, [0, 1, 2], 2),
    ]


def test_incremental_similarity_matches_full_recompute_as_users_exceed_max_narrow(
    spark, folder
):
    rng = random.Random(4)
    batches = [
        [(rng.choice([0, 0, 1, *range(12)]), rng.randrange(15), 0) for _ in range(40)]
        for _ in range(3)
    ]
    store = SimilarityStore(spark, folder, max_narrow=6)
    for batch in (0, 1, 1, 2, 0):
        store.apply(batch, visits_table(spark, batches[batch]))
    simulate_partial_write(f"{folder}/pair_counts/batch=3")

    def count_shared(a, b, last_batch):
        user_items = {
            (user, item)
            for batch in batches[: last_batch + 1]
            for user, item, _ in batch
        }
        return sum(
            (user, a) in user_items and (user, b) in user_items for user in range(12)
        )

    expected = [
        (*pair, count_shared(*pair, 1), count_shared(*pair, 2))
        for pair in itertools.combinations(range(15), 2)
    ]
    assert rows(store.pairs(earlier_batch=1).drop("similarity")) == [
        row for row in expected if row[3] >= 2
    ]


def test_recommender_runs_end_to_end_from_csv(spark, tmp_path, folder):
    recommender = Recommender.from_csv(spark, *write_csv_files(tmp_path))
    assert rows(recommender.analyze().report) == [EXPECTED_REPORT]
    with pytest.raises(RuntimeError, match="train"):
        recommender.recommend_one([1])

    recommender.train("hybrid", top_n=5)
    assert recommender.recommend_one([3, 1]) == [5, 99, 2, 4]
    assert recommender.recommend_one([1], top_n=3) == [2, 5]
    assert recommender.recommend_one([1], top_n=6) == [2, 5, 3, 4, 99]
    assert recommender.recommend_one([99]) == []
    recommender.export_sessions(folder, layout="csv")
    assert rows(recommender.evaluate(read_session_csv(spark, folder)).summary) == [
        (5, 5, 5, 1.0)
    ]


def test_larger_top_n_retrains_only_once(site, monkeypatch):
    recommender = Recommender(site.items, site.users, site.visits)
    recommender.train("hybrid", top_n=3)
    assert recommender.recommend_one([1], top_n=6) == [2, 5, 3, 4, 99]
    monkeypatch.delattr(HybridModel, "train")
    assert recommender.recommend_one([1], top_n=5) == [2, 5, 3, 4]
    assert recommender.recommend_one([1]) == [2, 5]


def test_training_on_raw_visits_requires_no_timestamps_or_sessions(site):
    recommender = Recommender(
        site.items, site.users, site.visits.select("user_id", "item_id")
    )
    recommender.train("weighted_hybrid", top_n=3, clean=False)
    # Cleaning would drop user 1's single-visit session on item 4, so item 5 would be recommended instead.
    assert recommender.recommend_one([1]) == [2, 4]


def test_cli_serves_saved_model_without_event_log(spark, tmp_path, folder, capsys):
    file_args = [
        f"--{name}={path}"
        for name, path in zip(("items", "users", "events"), write_csv_files(tmp_path))
    ]
    model_path = f"{folder}/hybrid_model"
    cli.main(
        [
            "recommend",
            *file_args,
            f"--out={folder}",
            "--model=hybrid",
            "--top-n=5",
            "3",
            "1",
        ]
    )
    cli.main(["serve", f"--stored={model_path}", "3", "1"])
    assert capsys.readouterr().out.split() == ["5,99,2,4"] * 2

    requests_table(spark, [[1]]).write.parquet(f"{folder}/requests")
    cli.main(
        [
            "serve",
            f"--stored={model_path}",
            "--top-n=3",
            f"--requests={folder}/requests",
            f"--out={folder}/answers",
        ]
    )
    assert collect_ranked(spark.read.parquet(f"{folder}/answers")) == {0: [2, 5]}
    with pytest.raises(InputError, match="top_n=6"):
        ModelServer.load(spark, model_path).recommend_one([1], top_n=6)


def test_registry_promotes_only_improved_and_fully_saved_versions(
    spark, site, folder, monkeypatch
):
    def fail_during_save(_, path):
        simulate_partial_write(f"{path}/neighbor_lists")
        raise InterruptedError

    # Item 1 is followed by item 2 in the first hundred seconds, and by item 3 from then on.
    transitions = [(0, 2), (100, 3), (110, 3), (200, 3), (300, 3)]
    visits = [
        visit
        for user, (ts, item) in enumerate(transitions)
        for visit in ((user, 1, ts), (user, item, ts + 1))
    ]
    visits = visits_table(spark, visits).withColumn(
        "received_at", F.timestamp_seconds("unix_ts")
    )
    registry = ModelRegistry(spark, folder, top_n=2, trial_seconds=100)
    with pytest.raises(InputError, match="no model"):
        registry.live_model()
    registry.consider(1, visits, site.catalog, 100)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HybridModel, "save", fail_during_save)
        registry.consider(2, visits, site.catalog, 200)
    assert collect_ranked(
        registry.live_model().recommend(requests_table(spark, [[1]]), 2)
    ) == {0: [2]}

    for version in (1, 2, 3):
        registry.consider(
            version, visits.filter(F.lit(version > 1)), site.catalog, 100 * version
        )
    decisions = [
        (1, 2, 0, None, True, 1),
        (2, 1, 1, 0, True, 2),
        (3, 1, 1, 1, False, 2),
    ]
    assert rows(registry.decisions().drop("cut_date")) == decisions
    assert collect_ranked(
        registry.live_model().recommend(requests_table(spark, [[1]]), 2)
    ) == {0: [3]}


def test_cli_evaluates_and_reports_skipped_sessions(spark, tmp_path, folder):
    items, users, events = write_csv_files(tmp_path)
    sessions = tmp_path / "sessions.csv"
    sessions.write_text(
        'user_id,session_id,session_items\n1,0,"1, 5"\n1,1,"1,99"\n2,0,4\n'
    )
    paths = {
        "items": items,
        "users": users,
        "events": events,
        "sessions": sessions,
        "out": folder,
    }
    cli.main(["evaluate", *(f"--{name}={path}" for name, path in paths.items())])

    def read_output(name):
        return spark.read.parquet(f"{folder}/attribute_evaluation/{name}")

    assert rows(read_output("summary")) == [(5, 1, 2, 0.5)]
    assert rows(read_output("sessions"), "target", "hit") == [(5, True), (99, False)]
    assert rows(read_output("skipped"), "session_items", "n_ids") == [("4", 1)]
