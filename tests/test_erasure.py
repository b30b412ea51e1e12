import pathlib

import pyarrow.parquet as pq
import pytest

from clicktrail import InputError
from clicktrail.jobs import erasure
from clicktrail.jobs.erasure import ErasableModel
from clicktrail.session import configured, run_concurrently
from clicktrail.sources import filesystem, scratch
from tests.support import rows

ERASED_USER_ID = 9


@pytest.fixture
def new_files(spark):
    """Return a function that lists the scratch files written since the test began."""
    scratch_root = pathlib.Path(scratch.scratch_path(spark)).parent
    existing_files = set(scratch_root.rglob("*.parquet"))
    return lambda: set(scratch_root.rglob("*.parquet")) - existing_files


def read_user_ids(files):
    tables = map(pq.read_table, files)
    return {
        user_id
        for table in tables
        if "user_id" in table.column_names
        for user_id in table["user_id"].to_pylist()
    }


def stop(*_):
    raise InterruptedError


def test_interrupted_erasure_completes_on_retry_and_purges_deleted_users_from_all_files(
    spark, site, new_files, monkeypatch, folder
):
    model = ErasableModel.build(site.visits, scratch.scratch_path(spark), top_n=3)
    for step in ("padded_neighbors", "remove_if_own"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(erasure, step, stop)
            model.erase_departed(site.users)
        assert ERASED_USER_ID in read_user_ids(new_files())

    assert model.erase_departed(site.users) == []
    files = new_files()
    assert read_user_ids(files) == {1, 2, 3}
    model.erase_departed(site.users)
    assert new_files() == files
    assert rows(model.effect().filter("visits_erased > 0").drop("neighbors")) == [
        (1, 1, 1, 2),
        (4, 1, 1, 1),
    ]
    saved_state = model.save(folder)

    model.erase_departed(site.users.limit(0))
    assert read_user_ids(new_files()) == set()
    assert rows(model.effect().filter("item_id = 2")) == [(2, 3, 2, 0, "")]

    model_without_user = ErasableModel.build(
        site.visits.filter(f"user_id != {ERASED_USER_ID}"), f"{folder}/other", top_n=3
    )
    assert list(map(rows, saved_state[:3])) == list(
        map(rows, model_without_user.state[:3])
    )


def test_new_process_resumes_interrupted_erasure_from_persisted_state(
    spark, site, monkeypatch, folder
):
    with pytest.raises(InputError, match="no completely written model"):
        ErasableModel(spark, folder).erase_departed(site.users)
    interrupted_model = ErasableModel.build(site.visits, folder, top_n=3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "mark_complete", stop)
        interrupted_model.erase_departed(site.users)

    # Simulate a new process: the only in-memory state is the set of directories it created.
    monkeypatch.setattr(filesystem, "_own_folders", set())
    model = ErasableModel(spark, folder)
    unowned_paths = model.erase_departed(site.users)
    assert unowned_paths == [f"{folder}/version=1", f"{folder}/version=2"]
    assert all(pathlib.Path(path).exists() for path in unowned_paths)
    assert read_user_ids(pathlib.Path(folder, "version=3").rglob("*.parquet")) == {
        1,
        2,
        3,
    }
    assert rows(model.effect().filter("visits_erased > 0").drop("neighbors")) == [
        (1, 1, 1, 2),
        (4, 1, 1, 1),
    ]
    assert rows(model.state.neighbors.selectExpr("max(neighbor_rank)")) == [(3,)]


def test_scratch_cleanup_includes_tables_from_other_threads(spark, new_files):
    def compute():
        (users,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3).toDF("user_id"))
        )
        return [scratch.materialize(users.groupBy().count())]

    assert rows(*scratch.run_with_scratch_cleanup(spark, compute)) == [(3,)]
    assert read_user_ids(new_files()) == set()


def test_join_with_large_user_table_does_not_shuffle_stored_visits(
    spark, folder, written_plans
):
    visits = spark.range(12).selectExpr(
        "id event_seq", "id % 3 user_id", "id item_id", "id unix_ts"
    )
    model = ErasableModel.build(visits, folder)
    written_plans.clear()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        model.erase_departed(spark.range(1, 100_000).toDF("user_id"))
    [rewrite_plan] = [plan for plan in written_plans if "unix_ts" in plan]
    assert "hashpartitioning" not in rewrite_plan
    assert rows(model.state.visits.groupBy("user_id").count()) == [(1, 4), (2, 4)]
