"""Incremental updates to a factor model between full training runs."""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.models.factors import FactorModel, fold_in
from clicktrail.operators.least_squares import OTHER_SIDE, gram_matrix
from clicktrail.operators.sessions import filter_complete_visits
from clicktrail.operators.similarity import CELL_KEY_COLUMNS, build_binary_matrix
from clicktrail.session import run_concurrently
from clicktrail.sources.batches import BatchLog, KeyedTable
from clicktrail.sources.scratch import materialize, release, materialize_and_release
from clicktrail.sources.tables import literal_table
from clicktrail.streaming.job import StreamJob

_CELL_SCHEMA = "user_id long, item_id long"


class _FactorTable:
    """Stores user or item ``factors`` and their ``origin``, sorted by ``key``, along with their Gram matrix.

    A fit needs only the vectors for its own interactions and the Gram matrix, which is updated incrementally, so no
    full table scan is required. Fitted factors remain pending until the batch is committed.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, rank: int):
        self._key, self._rank = key, rank
        schema = f"{key} long, factors array<float>, origin string"
        self.stored = KeyedTable(
            spark, f"{folder}/factors", schema, (key,), sorted_by=(key,)
        )
        self._grams = BatchLog(spark, f"{folder}/grams", "gram array<array<double>>")
        self._pending: list[DataFrame] = []
        self.gram = np.zeros((rank, rank))

    def begin(self, trained: DataFrame) -> None:
        """Reset to the last committed batch. On first use, commit the ``trained`` factors as batch 0."""
        if self.stored.last_batch() < 0:
            self.gram = gram_matrix(trained, self._rank)
            self._pending = [trained.withColumn("origin", F.lit("trained"))]
            self.commit(0)
        else:
            self.gram, self._pending = (
                np.array(self._grams.read([self.stored.last_batch()]).first()["gram"]),
                [],
            )

    def lookup(self, ids: DataFrame) -> DataFrame:
        """Return the current rows, including pending updates, for the keys in the materialized table ``ids``."""
        current = self.stored.lookup(ids)
        for updates in self._pending:
            current = updates.join(ids, self._key, "left_semi").unionByName(
                current.join(updates, self._key, "left_anti")
            )
        return current

    def put(self, fitted: DataFrame) -> None:
        """Stage the factors in the scratch table ``fitted`` and release it. Its IDs must have no pending updates."""
        previous = self.stored.lookup(fitted).toDF(
            self._key, "old_factors", "old_origin"
        )
        origin = F.when(
            F.col("old_origin").isin("trained", "refreshed"), "refreshed"
        ).otherwise("new")
        updates = fitted.join(previous, self._key, "left").select(
            self._key, "factors", origin.alias("origin")
        )
        signed_factors = fitted.selectExpr("factors", "1 AS sign").union(
            previous.selectExpr("old_factors", "-1")
        )
        updates, gram_delta = run_concurrently(
            fitted.sparkSession,
            partial(materialize, updates),
            partial(gram_matrix, signed_factors, self._rank),
        )
        self.gram, self._pending = self.gram + gram_delta, [*self._pending, updates]
        release(fitted)

    def commit(self, batch_id: int) -> None:
        """Commit pending updates unless the batch is already stored. The factor write also commits the Gram matrix."""
        if self._pending and batch_id > self.stored.last_batch():
            self._grams.replace(
                batch_id,
                literal_table(
                    self.stored.spark, [(self.gram.tolist(),)], self._grams.schema
                ),
            )
            self.stored.upsert(batch_id, reduce(DataFrame.unionByName, self._pending))
        release(*self._pending)
        self._pending = []


class StreamingFactors(StreamJob):
    """Folds live visits into a trained ``model``, given its training ``matrix``.

    Each batch refits the users who have new interactions against the item factors, then fits the visited items
    that were unseen in training against the user factors. Trained item factors stay fixed, which keeps the
    latent space from drifting.

    A new ID that has only interacted with other new IDs is fitted as soon as one of them is, in this batch or a later
    one. Until then it uses the mean trained factors as a cold-start fallback, so every logged user and item is covered.

    The first batch copies the model and the matrix into sorted tables. From then on, a batch looks up only the
    histories of its own users and new items, and the factors of the IDs they interacted with.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: FactorModel, matrix: DataFrame
    ):
        super().__init__(spark, folder)
        self._settings = model.settings
        self._trained = {"user_id": model.users, "item_id": model.items}
        self._matrix = matrix
        self._histories = BatchLog(
            spark, f"{folder}/histories", _CELL_SCHEMA, sorted_by=("user_id", "item_id")
        )
        self._audiences = BatchLog(
            spark,
            f"{folder}/new_audiences",
            _CELL_SCHEMA,
            sorted_by=("item_id", "user_id"),
        )
        self._waiting = BatchLog(spark, f"{folder}/waiting", _CELL_SCHEMA)
        self._sides = {
            key: _FactorTable(spark, f"{folder}/{name}", key, model.settings.rank)
            for key, name in zip(CELL_KEY_COLUMNS, ("users", "items"))
        }

    def writers(self, visits: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "factors": filter_complete_visits(visits)
            .select(*CELL_KEY_COLUMNS)
            .writeStream.foreachBatch(self._update)
        }

    def model(self) -> FactorModel:
        """Return the model as of the last batch."""
        return FactorModel(
            *(self._with_origin(key).drop("origin") for key in CELL_KEY_COLUMNS),
            self._settings,
        )

    def result(self) -> DataFrame:
        """Return all ``factors`` by ``kind`` and ``key_id``. ``origin`` is ``trained``, ``refreshed``, ``new`` or ``cold``."""
        users, items = (
            self._with_origin(key).select(
                F.lit(kind).alias("kind"),
                F.col(key).alias("key_id"),
                "origin",
                "factors",
            )
            for key, kind in zip(CELL_KEY_COLUMNS, ("user", "item"))
        )
        return users.unionByName(items)

    def _with_origin(self, key: str) -> DataFrame:
        trained = self._trained[key]
        mean_exprs = (
            F.coalesce(F.avg(F.col("factors")[index]), F.lit(0))
            for index in range(self._settings.rank)
        )
        mean_factors = F.lit(list(trained.agg(*mean_exprs).first())).cast(
            "array<float>"
        )
        stored = self._sides[key].stored
        fitted = (
            stored.read()
            if stored.last_batch() >= 0
            else trained.withColumn("origin", F.lit("trained"))
        )
        with_cold_start = fitted.join(
            self._waiting_cells().select(key).distinct(), key, "full"
        ).fillna("cold")
        return with_cold_start.withColumn(
            "factors", F.coalesce("factors", mean_factors)
        )

    def _waiting_cells(self) -> DataFrame:
        """Return the interactions for which neither the user nor the item could be fitted yet."""
        return self._waiting.read(self._waiting.batches()[-1:]).select(
            *CELL_KEY_COLUMNS
        )

    def _update(self, visits: DataFrame, micro_batch_id: int) -> None:
        batch_id = micro_batch_id + 1
        batch_df = self._staged(build_binary_matrix(visits), "arrived")
        begin_tasks = (
            partial(table.begin, self._trained[key])
            for key, table in self._sides.items()
        )
        run_concurrently(
            self.spark, partial(self._histories.append, 0, self._matrix), *begin_tasks
        )

        prior_df = self._histories.lookup(
            batch_df,
            [
                stored_id
                for stored_id in self._histories.batches()
                if stored_id < batch_id
            ],
        )
        self._histories.append(
            batch_id, batch_df.join(prior_df, CELL_KEY_COLUMNS, "left_anti")
        )
        new_interactions = self._histories.read([batch_id])
        fit_inputs = run_concurrently(
            self.spark,
            lambda: materialize(
                prior_df.unionByName(new_interactions).join(
                    new_interactions, "user_id", "left_semi"
                )
            ),
            lambda: materialize(
                self._audiences_of_new_items(new_interactions, batch_id)
            ),
        )
        self._fit(dict(zip(CELL_KEY_COLUMNS, fit_inputs)))

        unfitted = materialize(
            self._unfitted(
                self._waiting_cells()
                .union(new_interactions.select(*CELL_KEY_COLUMNS))
                .distinct()
            )
        )
        while not unfitted.filter("has_user_id OR has_item_id").isEmpty():
            self._fit(
                {key: unfitted.filter(f"NOT has_{key}") for key in CELL_KEY_COLUMNS}
            )
            unfitted = materialize_and_release(
                self._unfitted(unfitted.select(*CELL_KEY_COLUMNS)), unfitted
            )

        run_concurrently(
            self.spark,
            *(partial(table.commit, batch_id) for table in self._sides.values()),
        )
        self._waiting.append(batch_id, unfitted)
        release(*fit_inputs, unfitted)

    def _audiences_of_new_items(
        self, new_interactions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Record the ``new_interactions`` of items unseen in training, and return those items' full histories."""
        trained = (
            self._sides["item_id"]
            .lookup(new_interactions)
            .filter(F.col("origin") == "trained")
        )
        self._audiences.append(
            batch_id, new_interactions.join(trained, "item_id", "left_anti")
        )
        return self._audiences.lookup(self._audiences.read([batch_id]))

    def _fit(self, interactions: dict[str, DataFrame]) -> None:
        """Fit the user factors, then the item factors, each from its own entry in ``interactions``."""
        for key, other_key in OTHER_SIDE.items():
            if not interactions[key].isEmpty():
                fixed = self._sides[other_key]
                self._sides[key].put(
                    fold_in(
                        interactions[key],
                        key,
                        fixed.lookup(interactions[key]),
                        self._settings,
                        fixed.gram,
                    )
                )

    def _unfitted(self, interactions: DataFrame) -> DataFrame:
        """Return interactions missing user or item factors. ``has_user_id`` and ``has_item_id`` flag which exist."""
        lookups = run_concurrently(
            self.spark,
            *(
                partial(self._sides[key].lookup, interactions)
                for key in CELL_KEY_COLUMNS
            ),
        )
        for key, factors in zip(CELL_KEY_COLUMNS, lookups):
            interactions = interactions.join(
                factors.select(key, F.lit(True).alias(f"has_{key}")), key, "left"
            )
        return interactions.fillna(False).filter("NOT (has_user_id AND has_item_id)")
