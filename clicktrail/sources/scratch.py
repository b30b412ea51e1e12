"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects it from executor loss and gives Spark accurate size statistics
for choosing between a broadcast join and a shuffle join.
"""

import functools
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Sequence
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clicktrail.partitioning import get_shuffle_partitions
from clicktrail.session import apply_defaults, configured, run_concurrently
from clicktrail.sources.filesystem import create_temp_directory, delete_temp_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_own_folders: dict[tuple[str, str], str] = {}
_table_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_working_paths: ContextVar[list[str]] = ContextVar("working_paths")
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It may be left unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, name: str = "table") -> str:
    """Return a unique temporary path that is cleaned up when the application exits."""
    app_id = spark.sparkContext.applicationId
    checkpoint_dir = get_checkpoint_dir(spark)
    with _lock:
        if (app_id, checkpoint_dir) not in _own_folders:
            scratch_dir = f"{checkpoint_dir}/clicktrail-{uuid.uuid4().hex}"
            create_temp_directory(spark, scratch_dir)
            _own_folders[app_id, checkpoint_dir] = scratch_dir
    path = f"{_own_folders[app_id, checkpoint_dir]}/{name}-{uuid.uuid4().hex[:12]}"
    _working_paths.get([]).append(path)
    return path


def materialize(
    rows: DataFrame, bucket_by: str | None = None, n_buckets: int | None = None
) -> DataFrame:
    """Eagerly evaluate ``rows`` once and return the result as a scratch table.

    With ``bucket_by``, later joins and aggregations on that column do not shuffle the table. The input should
    already be partitioned by it, or every task writes a file for every bucket. ``n_buckets`` defaults to the
    number of shuffle partitions.
    """
    spark = apply_defaults(rows.sparkSession)
    path = scratch_path(spark)
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        if bucket_by is None:
            rows.write.parquet(path)
            table = spark.read.schema(rows.schema).parquet(path)
        else:
            table_name = f"clicktrail_{uuid.uuid4().hex}"
            writer = rows.write.bucketBy(
                n_buckets or get_shuffle_partitions(spark), bucket_by
            )
            writer.saveAsTable(table_name, format="parquet", path=path)
            # The resolved DataFrame retains the bucket spec, so the catalog entry can be dropped.
            table = spark.table(table_name)
            spark.sql(f"DROP TABLE {table_name}")
    _table_paths[table] = path
    return table


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *(functools.partial(materialize, df) for df in tables)
    )


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. The tables must not be read afterwards."""
    for table in tables:
        if path := _table_paths.get(table):
            delete_temp_path(table.sparkSession, path)
            _table_paths.pop(table, None)


def materialize_and_release(rows: DataFrame, *inputs: DataFrame) -> DataFrame:
    """``materialize`` the next state of a job, then ``release`` the scratch tables that it replaces."""
    table = materialize(rows)
    release(*inputs)
    return table


def run_with_scratch_cleanup(
    spark: SparkSession, compute: Callable[[], Sequence[DataFrame]]
) -> Sequence[DataFrame]:
    """Return the result of ``compute`` and delete any other scratch tables it created, or all of them if it fails."""
    created_paths, results = [], []
    token = _working_paths.set(created_paths)
    try:
        results = compute()
        return results
    finally:
        _working_paths.reset(token)
        for path in set(created_paths) - {_table_paths[table] for table in results}:
            delete_temp_path(spark, path)
