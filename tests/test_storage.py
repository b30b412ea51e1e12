import pathlib
from types import SimpleNamespace

import pytest

from clicktrail import InputError
from clicktrail.sources.batches import AdditiveTable, BatchLog, KeyedTable
from clicktrail.sources.filesystem import delete_temp_path
from clicktrail.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_checkpoint_dir,
    materialize_and_release,
)
from clicktrail.sources.tables import literal_table, read_stored, write_table
from tests.support import corrupt_files, simulate_partial_write, rows, rows_scanned

SCHEMA = "key long, value string"


def fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_tables_use_shared_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            fake_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///checkpoints/"})
        )
        == "hdfs:///checkpoints"
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(fake_cluster_session({}))


def test_read_rejects_partially_written_table(spark, folder):
    simulate_partial_write(folder)
    with pytest.raises(InputError, match="no completely written table"):
        read_stored(spark, folder)


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_batch_log_skips_replayed_batches_and_rewrites_partial_ones(spark, folder):
    log = BatchLog(spark, folder, SCHEMA)
    assert (log.batches(), rows(log.read())) == ([], [])
    log.append(0, literal_table(spark, [(1, "first")], SCHEMA))
    log.append(0, literal_table(spark, [(1, "again")], SCHEMA))
    simulate_partial_write(f"{folder}/batch=1")
    assert (log.batches(), rows(log.read())) == ([0], [(1, "first", 0)])
    log.append(1, literal_table(spark, [(2, "second")], SCHEMA))
    assert rows(log.read()) == [(1, "first", 0), (2, "second", 1)]


def folder_names(path):
    return sorted(
        (entry.name for entry in pathlib.Path(path).iterdir()),
        key=lambda name: name.partition("=")[2],
    )


@pytest.mark.parametrize("n_first, kinds", [(1, {"snapshot"}), (5000, {"merged"})])
def test_keyed_table_rewrites_snapshot_only_when_changes_exceed_its_size(
    spark, folder, n_first, kinds
):
    table = KeyedTable(spark, folder, SCHEMA, ("key",), max_changes=2)
    expected = {}
    for batch in range(7):
        changes = {
            key: f"batch {batch}"
            for key in ((batch, batch // 2) if batch else range(n_first))
        }
        table.upsert(batch, literal_table(spark, changes.items(), SCHEMA))
        expected.update(changes)
        assert rows(table.read()) == sorted(expected.items())
    assert {name.partition("=")[0] for name in folder_names(folder)[1:]} == {
        "changes",
        *kinds,
    }


def test_small_batch_scans_only_matching_pages_of_keyed_table(spark, folder):
    table = KeyedTable(spark, folder, SCHEMA, ("key",), sorted_by=("key",))
    table.upsert(
        0,
        spark.range(200_000).selectExpr(
            "id AS key", "if(id = 7, 'old', md5(string(id))) AS value"
        ),
    )
    batch = literal_table(spark, [(7, "new")], SCHEMA)
    assert rows(table.lookup(batch)) == [(7, "old")]
    restore_files = corrupt_files(pathlib.Path(folder).rglob("part-*"))
    table.upsert(1, batch)
    restore_files()
    assert rows(table.lookup(batch)) == [(7, "new")]
    assert 0 < rows_scanned(table.lookup(batch)) < 1000


def test_additive_upsert_does_not_read_large_snapshot(spark, folder):
    table = AdditiveTable(
        spark, folder, "key long, n long", ("key",), max_changes=2, merges={"n": "sum"}
    )
    table.upsert(0, spark.range(5000).selectExpr("id AS key", "id AS n"))
    restore_files = corrupt_files(pathlib.Path(folder).rglob("part-*"))
    for batch in (1, 2, 2, 3, 4):
        table.upsert(batch, literal_table(spark, [(7, 100)], table.schema))
    restore_files()
    assert "merged=3" in folder_names(folder)
    assert rows(table.read().filter("key IN (7, 8)")) == [(7, 407), (8, 8)]


def test_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    scratch = materialize(spark.range(3))
    stored = write_table(spark.range(3), str(tmp_path / "kept"))
    files = [pathlib.Path(name.removeprefix("file:")) for name in scratch.inputFiles()]
    filtered = materialize_and_release(scratch.filter("id > 0"), scratch, stored)
    assert files and not any(path.exists() for path in files)
    with pytest.raises(ValueError, match="not a scratch path"):
        delete_temp_path(spark, str(tmp_path / "kept"))
    assert (filtered.count(), stored.count()) == (2, 3)


def test_interrupted_or_replayed_upsert_leaves_table_unchanged(spark, folder):
    table = KeyedTable(spark, folder, SCHEMA, ("key",))
    table.upsert(4, literal_table(spark, [(1, "kept")], SCHEMA))
    simulate_partial_write(f"{folder}/changes=5")
    table.upsert(4, literal_table(spark, [(1, "repeated")], SCHEMA))
    assert rows(table.read()) == [(1, "kept")]
    table.upsert(5, literal_table(spark, [(1, "redone")], SCHEMA))
    assert rows(table.read()) == [(1, "redone")]
