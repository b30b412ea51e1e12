"""Session and item similarity stores, updated incrementally from numbered batches of visits.

Batches are applied in ascending order. Committed batches are skipped, so replaying all batches is enough to
recover from a failure.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.functions.times import WEEK, floor_to
from clicktrail.operators.baskets import MAX_NARROW, cosine, split_baskets
from clicktrail.operators.overlaps import compute_overlaps
from clicktrail.operators.sessions import (
    SESSION,
    SESSION_GAP,
    VISIT,
    VISIT_ORDER,
    filter_complete_visits,
    session_number,
    aggregate_time_spans,
)
from clicktrail.operators.similarity import CELL_KEY_COLUMNS, build_binary_matrix
from clicktrail.operators.wide_baskets import lookup_pair_products
from clicktrail.partitioning import prepare_skew_join_lookup, repartition_for_fanout
from clicktrail.sources.batches import PARTITION_COLUMN, BatchLog, KeyedTable
from clicktrail.sources.scratch import materialize, release

_PAIR_KEY = ["item_a", "item_b"]
_STORED_SESSION_COLUMNS = ["user_id", "first_ts", "last_ts"]


class SessionStore:
    """Incrementally maintained clean sessions. A late-arriving visit may extend, reorder or merge stored sessions.

    A stored session keeps its time span and its first visit to each item, which is all that a merge needs.
    Single-item sessions are kept too, as they may grow. A replaced session is overwritten by a tombstone row.

    Sessions are partitioned by the ``period`` in which they end, and a batch prunes partitions too old to be affected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: int = SESSION_GAP,
        period: int = WEEK,
    ):
        self._gap = gap
        self._period = period
        schema = (
            "user_id long, first_ts long, last_ts long, "
            "visits array<struct<unix_ts: long, event_seq: long, item_id: long>>, since_batch int"
        )
        self._table = KeyedTable(
            spark,
            folder,
            schema,
            tuple(_STORED_SESSION_COLUMNS),
            part=floor_to("last_ts", period),
        )

    def apply(self, batch_id: int, visits: DataFrame) -> None:
        """Merge a batch, recomputing and upserting only the sessions affected by its visits."""
        if batch_id <= self._table.last_batch():
            return
        new_visits = filter_complete_visits(visits).select(
            *VISIT, "event_seq", floor_to("unix_ts", self._gap).alias("slot")
        )
        [min_partition] = new_visits.agg(
            floor_to(F.min("unix_ts") - self._gap, self._period)
        ).first()
        stored_sessions = self._table.read(
            F.col(PARTITION_COLUMN) >= F.lit(min_partition)
        ).dropna(subset="visits")
        spans = materialize(self._touched_spans(new_visits, stored_sessions))
        replaced_sessions = stored_sessions.join(
            spans.filter(F.isnull("slot")), _STORED_SESSION_COLUMNS
        )

        visit = F.struct(*VISIT_ORDER, "item_id")
        merged_sessions = (
            new_visits.join(spans, ["user_id", "slot"])
            .select(*SESSION, "last_ts", *VISIT_ORDER, "item_id")
            .union(replaced_sessions.select(*SESSION, "last_ts", F.inline("visits")))
            .groupBy(*SESSION, "item_id")
            .agg(F.min(visit).alias("visit"), F.max("last_ts").alias("last_ts"))
            .groupBy(*SESSION)
            .agg(
                F.min("visit.unix_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sort_array(F.collect_list("visit")).alias("visits"),
            )
        )
        previous_state = F.struct(
            "last_ts", F.col("visits.item_id").alias("items"), "since_batch"
        )
        previous_sessions = replaced_sessions.select(
            "user_id", "first_ts", previous_state.alias("was")
        )
        since_batch = F.when(
            F.col("visits.item_id") == F.col("was.items"), F.col("was.since_batch")
        ).otherwise(batch_id)
        # A session that now ends later has a new key, so its old key gets a tombstone row.
        end_ts = F.explode(
            F.array_compact(F.array_distinct(F.array("last_ts", "was.last_ts")))
        )
        changes = merged_sessions.join(
            previous_sessions, ["user_id", "first_ts"], "full"
        ).withColumn("end", end_ts)
        visits_or_null = F.when(F.col("end") == F.col("last_ts"), F.col("visits"))
        self._table.upsert(
            batch_id,
            changes.withColumns(
                {
                    "last_ts": F.col("end"),
                    "visits": visits_or_null,
                    "since_batch": since_batch,
                }
            ),
        )
        release(spans)

    def sessions(self) -> DataFrame:
        """Return ``user_id``, ``start_ts``, ``item_ids`` and ``since_batch``, the batch that last changed the row."""
        return (
            self._table.read()
            .filter(F.array_size("visits") >= 2)
            .select("user_id", "first_ts", "visits.item_id", "since_batch")
            .toDF("user_id", "start_ts", "item_ids", "since_batch")
        )

    def _touched_spans(
        self, new_visits: DataFrame, stored_sessions: DataFrame
    ) -> DataFrame:
        """Assign merged session ids to the time slots of new visits and the stored sessions they merge with."""
        slots = aggregate_time_spans(new_visits, "slot")
        candidate_sessions = stored_sessions.select(*_STORED_SESSION_COLUMNS).join(
            slots, "user_id", "left_semi"
        )
        return (
            slots.unionByName(candidate_sessions, allowMissingColumns=True)
            .withColumn("session_id", session_number(self._gap))
            .withColumn("n_slots", F.count("slot").over(Window.partitionBy(*SESSION)))
            .filter(F.col("n_slots") > 0)
        )


class SimilarityStore:
    """Incrementally maintained counts of shared users per item pair, without session cleaning.

    Each batch stores its new user-item cells and the resulting pair count deltas. A user with more than
    ``max_narrow`` items is removed from the counts, and their contribution is computed from the cells at read time.
    Cells are sorted by user, so a batch reads only the Parquet pages that contain its users.
    """

    def __init__(self, spark: SparkSession, folder: str, max_narrow: int = MAX_NARROW):
        self._max_narrow = max_narrow
        self._cells = BatchLog(
            spark,
            f"{folder}/cells",
            "user_id long, item_id long",
            sorted_by=tuple(CELL_KEY_COLUMNS),
        )
        self._counts = BatchLog(
            spark, f"{folder}/pair_counts", "item_a long, item_b long, dot long"
        )

    def apply(self, batch_id: int, visits: DataFrame) -> None:
        """Merge a batch without reading earlier visits. The batch is committed once its pair counts are written."""
        applied_batches = self._counts.batches()
        if batch_id <= max(applied_batches, default=-1):
            return
        incoming_cells = materialize(
            build_binary_matrix(filter_complete_visits(visits))
        )
        existing_cells = self._cells.lookup(incoming_cells, applied_batches)
        self._cells.replace(
            batch_id, incoming_cells.join(existing_cells, CELL_KEY_COLUMNS, "left_anti")
        )
        self._counts.append(
            batch_id,
            self._count_changes(
                existing_cells.unionByName(self._cells.read([batch_id])), batch_id
            ),
        )
        release(incoming_cells)

    def pairs(self, earlier_batch: int, min_shared: int = 2) -> DataFrame:
        """Return item pairs with current ``shared_users`` and cosine, plus ``shared_before`` as of ``earlier_batch``."""
        cells = self._cells.read(self._counts.batches())
        counts = self._counts.read()
        is_earlier = F.col("batch") <= earlier_batch
        baskets = split_baskets(
            cells.withColumnRenamed("user_id", "basket"), self._max_narrow, strict=True
        )
        pairs = materialize(
            compute_overlaps(baskets, min_dot=min_shared, narrow_dots=counts)
        )
        earlier_counts = (
            counts.filter(is_earlier)
            .join(pairs, _PAIR_KEY, "left_semi")
            .select(*_PAIR_KEY, "dot")
        )
        if baskets.wide is not None:
            earlier_cells = baskets.wide.members.filter(is_earlier)
            earlier_wide_baskets = (
                earlier_cells.groupBy("basket")
                .count()
                .filter(F.col("count") > self._max_narrow)
            )
            uncounted_cells = earlier_cells.join(
                earlier_wide_baskets, "basket", "left_semi"
            )
            earlier_counts = earlier_counts.union(
                lookup_pair_products(pairs, uncounted_cells).select(*_PAIR_KEY, "dot")
            )
        return pairs.join(
            earlier_counts.groupBy(*_PAIR_KEY).agg(F.sum("dot").alias("before")),
            _PAIR_KEY,
            "left",
        ).select(
            *_PAIR_KEY,
            F.coalesce("before", F.lit(0)).alias("shared_before"),
            F.col("dot").alias("shared_users"),
            cosine().alias("similarity"),
        )

    def _count_changes(self, cells: DataFrame, batch_id: int) -> DataFrame:
        """Compute count deltas: +1 per pair with a new cell, -1 per old pair of a user who now exceeds ``max_narrow``."""
        is_new = F.col("batch") == batch_id
        affected_users = prepare_skew_join_lookup(
            cells.groupBy("user_id")
            .agg(F.count_if(~is_new).alias("n_before"), F.count("*").alias("n_now"))
            .filter(
                (F.col("n_now") > F.col("n_before"))
                & (F.col("n_before") <= self._max_narrow)
            )
        )
        exceeds_limit = F.col("n_now") > self._max_narrow
        cell_deltas = repartition_for_fanout(
            cells.join(affected_users, "user_id")
            .filter(~(exceeds_limit & is_new))
            .select(
                *CELL_KEY_COLUMNS,
                F.when(exceeds_limit, -1).otherwise(is_new.cast("int")).alias("change"),
            ),
            "user_id",
        )
        return (
            cell_deltas.filter(F.col("change") != 0)
            .join(
                cell_deltas.toDF("user_id", "other_id", "other_change").hint("merge"),
                "user_id",
            )
            .filter(
                (F.col("other_change") == 0) | (F.col("item_id") < F.col("other_id"))
            )
            .groupBy(
                F.least("item_id", "other_id").alias("item_a"),
                F.greatest("item_id", "other_id").alias("item_b"),
            )
            .agg(F.sum("change").alias("dot"))
        )
