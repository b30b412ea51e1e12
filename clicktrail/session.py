"""SparkSession configuration and concurrency helpers for clicktrail jobs."""

import functools
import os
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# IN lists up to this size are pushed down to Parquet as individual values. Longer lists skip pages by min/max only.
IN_FILTER_PUSHDOWN_THRESHOLD = 128

# Tuning settings that do not affect results. Jobs also apply them to externally created sessions.
DEFAULTS = {
    # Joins on a hot user or item key rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(IN_FILTER_PUSHDOWN_THRESHOLD),
}

SETTINGS = {
    **DEFAULTS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs and micro-batches rerun the same stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down building large query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("clicktrail").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = DEFAULTS
) -> SparkSession:
    """Apply ``defaults`` to the session without overriding keys that are already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def expose_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the Python workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``.

    Also limit NumPy's threads as Spark does on a cluster. Otherwise, each worker would start one thread per core.
    """
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[1])
    if not sc.master.startswith("local"):
        return
    sc.environment.setdefault("OMP_NUM_THREADS", spark.conf.get("spark.task.cpus", "1"))
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if project_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, project_root])


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` within a ``with`` block, without overriding keys that are already set."""
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def once(step: Callable[[], object]) -> Callable[[], object]:
    """Return a thread-safe, memoized ``step``. The first caller runs it and the others block on its result."""
    lock = threading.Lock()
    cached_step = functools.cache(step)

    def wrapper() -> object:
        with lock:
            return cached_step()

    return wrapper
