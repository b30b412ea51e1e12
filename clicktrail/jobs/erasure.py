"""Erase deleted users from stored sessions and the neighbor model without reprocessing the visit log."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.errors import InputError
from clicktrail.operators.sessions import clean_visits, with_event_time
from clicktrail.operators.similarity import CELL_KEY_COLUMNS, padded_neighbors
from clicktrail.session import configured
from clicktrail.sources.filesystem import (
    children,
    has_success_marker,
    create_owned_directory,
    mark_complete,
    remove_if_own,
)
from clicktrail.sources.scratch import run_with_scratch_cleanup, materialize, release
from clicktrail.sources.tables import (
    literal_table,
    read_stored_tables,
    write_table,
    write_tables,
)

_VERSION = re.compile("version=([0-9]+)")
# Use zstd because every version stores a full copy of the cleaned visits.
_COMPACT = {"spark.sql.parquet.compression.codec": "zstd"}


class ErasableState(NamedTuple):
    """Model state: cleaned ``visits``, user-item matrix ``cells``, ``neighbors`` and per-item ``erased`` totals."""

    visits: DataFrame
    cells: DataFrame
    neighbors: DataFrame
    erased: DataFrame


class ErasableModel:
    """Cleaned sessions and neighbor lists stored in ``folder``, with support for user erasure.

    Each state is a numbered version, committed by its success marker. An erasure writes a full new version
    before removing the old one. After any failure, including a process crash, the latest committed version
    is intact, and another process can resume using only the folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @classmethod
    def build(cls, visits: DataFrame, folder: str, top_n: int = 10) -> ErasableModel:
        """Build and store the model state from a visit log, with ``top_n`` neighbors per item."""

        def write_base_tables(path: str) -> DataFrame:
            cleaned_visits = write_table(
                with_event_time(clean_visits(visits, positions=True)), f"{path}/visits"
            )
            cells = cleaned_visits.groupBy(*CELL_KEY_COLUMNS).agg(
                F.count("*").alias("n_visits")
            )
            empty_totals = literal_table(
                visits.sparkSession,
                [],
                "item_id long, visits_erased long, users_erased long",
            )
            return write_tables(path, cells=cells, erased=empty_totals)["cells"]

        model = cls(visits.sparkSession, folder)
        model._commit(write_base_tables, top_n)
        return model

    @property
    def state(self) -> ErasableState:
        """The tables of the latest committed version."""
        return ErasableState(
            *read_stored_tables(self._spark, self._current(), *ErasableState._fields)
        )

    def erase_departed(self, users: DataFrame) -> list[str]:
        """Erase all users missing from ``users``. If there are none, no table is rewritten.

        Only outdated versions written by this process are deleted. Returns the paths of outdated versions
        left by other processes. These are no longer read, and the caller must expire them.
        """
        state = self.state
        # Materializing gives Spark size statistics, so a small set of deleted users can be joined without a shuffle.
        deleted_users = materialize(
            state.cells.select("user_id").distinct().join(users, "user_id", "left_anti")
        )
        try:
            if not deleted_users.isEmpty():
                top_n = state.neighbors.schema["neighbor_rank"].metadata["top_n"]
                self._commit(
                    lambda path: write_tables(
                        path, **_filter_erased_users(state, deleted_users)
                    )["cells"],
                    top_n,
                )
        finally:
            release(deleted_users)
        outdated_paths = sorted(set(self._versions().values()) - {self._current()})
        return [path for path in outdated_paths if not remove_if_own(self._spark, path)]

    def effect(self) -> DataFrame:
        """Return erasure totals, ``users_left`` and ``neighbors`` as text for each item that ever had a clean visit."""
        _, cells, neighbors, erased = self.state
        user_counts = cells.groupBy("item_id").agg(F.count("*").alias("users_left"))
        ranked_ids = F.sort_array(
            F.collect_list(F.struct("neighbor_rank", "neighbor_id"))
        )["neighbor_id"]
        neighbor_lists = neighbors.groupBy("item_id").agg(
            F.array_join(ranked_ids.cast("array<string>"), ",").alias("neighbors")
        )
        return (
            erased.join(user_counts.join(neighbor_lists, "item_id"), "item_id", "full")
            .fillna(0)
            .fillna("")
        )

    def save(self, folder: str) -> ErasableState:
        """Write a snapshot of the state, each table in a subfolder of the same name. Later erasures do not affect it."""
        return ErasableState(**write_tables(folder, **self.state._asdict()))

    def _versions(self) -> dict[int, str]:
        """Map each version number, committed or not, to its path, latest first."""
        matches = filter(
            None, map(_VERSION.fullmatch, children(self._spark, self._folder))
        )
        return dict(
            sorted(
                ((int(match[1]), f"{self._folder}/{match[0]}") for match in matches),
                reverse=True,
            )
        )

    def _current(self) -> str:
        for path in self._versions().values():
            if has_success_marker(self._spark, path):
                return path
        raise InputError(f"there is no completely written model in {self._folder}")

    def _commit(
        self, write_base_tables: Callable[[str], DataFrame], top_n: int
    ) -> None:
        """Commit the next version, recomputing all neighbor lists (any may change) and cleaning up scratch tables."""
        path = f"{self._folder}/version={max(self._versions(), default=0) + 1}"
        create_owned_directory(self._spark, path)
        with configured(self._spark, _COMPACT):
            cells = write_base_tables(path)

        def write_neighbors() -> list[DataFrame]:
            neighbors = padded_neighbors(cells.select(*CELL_KEY_COLUMNS), top_n)
            write_table(
                neighbors.withMetadata("neighbor_rank", {"top_n": top_n}),
                f"{path}/neighbors",
            )
            return []

        run_with_scratch_cleanup(self._spark, write_neighbors)
        mark_complete(self._spark, path)


def _filter_erased_users(
    state: ErasableState, deleted_users: DataFrame
) -> dict[str, DataFrame]:
    """Return all updated tables except the neighbors. Sessions are independent across users, so filtering is enough."""
    visits, cells = (
        df.join(deleted_users, "user_id", "left_anti").select(*df.columns)
        for df in state[:2]
    )
    erased_cells = state.cells.join(deleted_users, "user_id", "left_semi").select(
        "item_id", "n_visits", F.lit(1)
    )
    totals = (F.sum(name).alias(name) for name in ("visits_erased", "users_erased"))
    return {
        "visits": visits,
        "cells": cells,
        "erased": state.erased.union(erased_cells).groupBy("item_id").agg(*totals),
    }
