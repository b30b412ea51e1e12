"""Parquet tables written in numbered batches, for incremental and streaming jobs.

Each batch is a directory that becomes visible only once its write commits. Writes are idempotent: a replayed batch
is skipped and a partially written one is overwritten. Readers see the table as of the last committed batch.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import KW_ONLY, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.sources.filesystem import children, has_success_marker, size_in_bytes
from clicktrail.sources.sorted_tables import build_key_filter, write_sorted
from clicktrail.sources.tables import literal_table, write_table

PARTITION_COLUMN = "_part"

_FOLDER_NAME = re.compile(r"(batch|snapshot|merged|changes)=([0-9]+)")


@dataclass(frozen=True, eq=False)
class _BatchFolders:
    """Base class for batch storage, with two optional layouts that avoid full scans.

    With ``part``, an integer expression, each batch is partitioned into one subdirectory per value. With
    ``sorted_by``, files are sorted by those columns, and rows can be looked up by the leading sort column.
    """

    spark: SparkSession
    path: str
    schema: str
    _: KW_ONLY
    part: Column | None = None
    sorted_by: tuple[str, ...] = ()

    def _near(self, keys_df: DataFrame) -> Column | None:
        """Build a pushdown filter for ``read`` that skips Parquet pages that cannot contain a key in ``keys_df``."""
        return (
            build_key_filter(keys_df, self.sorted_by[0])
            if self.sorted_by and self._folder_names()
            else None
        )

    def _folder_names(self) -> list[tuple[int, str]]:
        """List the batch ID and name of every batch directory, committed or not, newest first."""
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, children(self.spark, self.path))
        )
        return sorted(((int(match[2]), match[0]) for match in matches), reverse=True)

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.select(*StructType.fromDDL(self.schema).names)
        if self.sorted_by:
            write_sorted(df, path, self.sorted_by)
        elif self.part is None:
            write_table(df, path)
        else:
            write_table(
                df.withColumn(PARTITION_COLUMN, self.part).hint(
                    "rebalance", PARTITION_COLUMN
                ),
                path,
                partition_by=PARTITION_COLUMN,
            )

    def _scan(
        self, schema: str, base_path: str, paths: list[str], where: Column | None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            schema if self.part is None else f"{schema}, {PARTITION_COLUMN} long"
        )
        df = reader.option("basePath", base_path).parquet(*paths)
        return (df if where is None else df.filter(where)).select(
            *StructType.fromDDL(schema).names
        )


@dataclass(frozen=True, eq=False)
class BatchLog(_BatchFolders):
    """An append-only table."""

    _known_whole: set[int] = field(default_factory=set, init=False, repr=False)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        if batch_id not in self._known_whole and has_success_marker(
            self.spark, self._folder(batch_id)
        ):
            self._known_whole.add(batch_id)
        return batch_id in self._known_whole

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            batch_id for batch_id, _ in self._folder_names() if self.has(batch_id)
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if not self.has(batch_id):
            self.replace(batch_id, df)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the given batch with ``df``. Intended for logs whose commits are tracked by another table."""
        self._write(df, self._folder(batch_id))

    def read(
        self, batch_ids: Iterable[int] | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the given batches, or all committed batches by default, with a ``batch`` column."""
        paths = [
            self._folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        schema = f"{self.schema}, batch long"
        return (
            self._scan(schema, self.path, paths, where)
            if paths
            else literal_table(self.spark, [], schema)
        )

    def lookup(
        self, keys_df: DataFrame, batch_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the rows whose leading sort column matches a key in ``keys_df``. Requires a sorted log."""
        return self.read(batch_ids, self._near(keys_df)).join(
            keys_df, self.sorted_by[0], "left_semi"
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True, eq=False)
class KeyedTable(_BatchFolders):
    """A table in which each batch replaces all rows for its keys. Keys must be non-null and determine the partition.

    Each batch writes only its own rows as a delta. After ``max_changes`` deltas, they are compacted into one directory
    to keep reads cheap. The full table is rewritten only once the deltas are as large as the snapshot. Directories
    older than the latest ``snapshot=`` are no longer read and may be expired.
    """

    keys: tuple[str, ...]
    max_changes: int = 15

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self._live_folders(), default=-1)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current table, optionally filtered by key or partition. Later batches do not affect the result."""
        return self._combine(self._layers(self._live_folders().values(), where))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``keys_df``."""
        return self.read(self._near(keys_df)).join(
            keys_df, list(self.keys), "left_semi"
        )

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df`` as the given batch, unless that batch or a later one is already committed."""
        active_paths = self._live_folders()
        if batch_id <= max(active_paths, default=-1):
            return
        write_type, paths_to_compact = self._next_folder(list(active_paths.values()))
        df = df.select(*StructType.fromDDL(self.schema).names)
        self._write(
            self._combine([df, *self._layers(paths_to_compact)]),
            f"{self.path}/{write_type}={batch_id}",
        )

    def _next_folder(self, active_paths: list[str]) -> tuple[str, list[str]]:
        """Return the next batch's write type and the active directories to compact into it."""
        if 0 < len(active_paths) <= self.max_changes:
            return "changes", []
        sizes = [size_in_bytes(self.spark, path) for path in active_paths]
        return (
            ("merged", active_paths[:-1])
            if sum(sizes[:-1]) < sum(sizes[-1:])
            else ("snapshot", active_paths)
        )

    def _layers(
        self, paths: Iterable[str], where: Column | None = None
    ) -> list[DataFrame]:
        return [self._scan(self.schema, path, [path], where) for path in paths]

    def _combine(self, layers: list[DataFrame]) -> DataFrame:
        if len(layers) > 1:
            return self._merge(layers)
        return layers[0] if layers else literal_table(self.spark, [], self.schema)

    def _merge(self, layers: list[DataFrame]) -> DataFrame:
        """Merge two or more layers, ordered newest first, keeping the latest rows for each key."""
        *deltas, base_df = layers
        changes_df = reduce(
            DataFrame.union,
            (df.withColumn("_age", F.lit(age)) for age, df in enumerate(deltas)),
        )
        latest_df = changes_df.withColumn(
            "_newest", F.min("_age").over(Window.partitionBy(*self.keys))
        ).filter("_age = _newest")
        unchanged_df = base_df.join(
            changes_df.select(*self.keys), list(self.keys), "left_anti"
        )
        return latest_df.select(*base_df.columns).unionByName(unchanged_df)

    def _live_folders(self) -> dict[int, str]:
        """Map committed batch IDs to paths, from the newest back to the latest snapshot, skipping superseded deltas."""
        active_paths, is_compacted = {}, False
        for batch_id, name in self._folder_names():
            is_snapshot = name.startswith("snapshot")
            if (is_snapshot or not is_compacted) and has_success_marker(
                self.spark, f"{self.path}/{name}"
            ):
                active_paths[batch_id], is_compacted = (
                    f"{self.path}/{name}",
                    name.startswith("merged"),
                )
                if is_snapshot:
                    break
        return active_paths


@dataclass(frozen=True, eq=False)
class AdditiveTable(KeyedTable):
    """A keyed table that aggregates values across batches, so a batch does not need to read the existing rows.

    ``merges`` maps each non-key column to its aggregate function, such as ``sum`` or ``max``.
    """

    merges: Mapping[str, str] = field(kw_only=True)

    def _merge(self, layers: list[DataFrame]) -> DataFrame:
        agg_exprs = (
            F.call_function(agg_func, F.col(col_name)).alias(col_name)
            for col_name, agg_func in self.merges.items()
        )
        return reduce(DataFrame.union, layers).groupBy(*self.keys).agg(*agg_exprs)
