"""Streaming leaderboard of the most viewed item in each category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.functions.times import DAY, HOUR
from clicktrail.operators.dimensions import with_category
from clicktrail.partitioning import prepare_skew_join_lookup
from clicktrail.sources.batches import PARTITION_COLUMN, BatchLog, KeyedTable
from clicktrail.sources.scratch import materialize, release
from clicktrail.streaming.feeds import accepted_visits
from clicktrail.streaming.job import StreamJob

_SPAN_BITS = 4
_SPAN_WINDOWS = 1 << _SPAN_BITS
_AUDIENCE_KEYS = ["span", "item_id"]


class StreamingTopItems(StreamJob):
    """Tracks the item with the most distinct visitors per category and sliding window.

    Visitors are stored in a table, since streaming state would hold one row in memory per visitor and window.
    Consecutive windows are grouped into a ``span``, in which a visit's windows are encoded as a bitmask. Each batch
    recounts only its own items and spans. Span partitions may be expired once no accepted visit can fall into them.

    Visitor counts never decrease, so a window's top item is either the stored one or one updated in this batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        length: int = DAY,
        slide: int = 6 * HOUR,
    ):
        if not 0 < slide <= length:
            raise ValueError(
                f"windows of {length} seconds cannot start every {slide} seconds"
            )
        super().__init__(spark, folder)
        self._catalog = catalog
        self._length, self._slide = length, slide
        schema = "span long, item_id long, user_id long, windows int"
        self._visitors = BatchLog(
            spark, f"{folder}/visitors", schema, part=F.col("span")
        )
        schema = "window_start long, category string, item_id long, n_users long"
        self._board = KeyedTable(
            spark, f"{folder}/board", schema, ("window_start", "category")
        )

    def writers(self, visits: DataFrame) -> dict[str, DataStreamWriter]:
        board_writer = self._in_spans(accepted_visits(visits)).writeStream.foreachBatch(
            self._update
        )
        return {"board": board_writer, "set_aside": self._set_aside_writer(visits)}

    def result(self) -> DataFrame:
        return self._board.read()

    def _in_spans(self, visits: DataFrame) -> DataFrame:
        """Explode each visit into one row per ``span``, with a bitmask of the ``windows`` that contain it."""

        def last_window_sql(ts_expr: str) -> str:
            return f"({ts_expr} - pmod({ts_expr}, {self._slide})) div {self._slide}"

        window_bounds = (
            f"{last_window_sql(f'unix_ts - {self._length}')} + 1 AS first",
            f"{last_window_sql('unix_ts')} AS last",
        )
        low_bit = f"int(greatest(first - span * {_SPAN_WINDOWS}, 0))"
        high_bit = f"int(least(last - span * {_SPAN_WINDOWS}, {_SPAN_WINDOWS - 1}))"
        spans = F.sequence(
            F.shiftright("first", _SPAN_BITS), F.shiftright("last", _SPAN_BITS)
        )
        return (
            visits.selectExpr("item_id", "user_id", *window_bounds)
            .withColumn("span", F.explode(spans))
            .selectExpr(
                *_AUDIENCE_KEYS,
                "user_id",
                f"shiftleft(2, {high_bit}) - shiftleft(1, {low_bit}) AS windows",
            )
        )

    def _update(self, visitors: DataFrame, batch_id: int) -> None:
        self._visitors.append(batch_id, visitors)
        batch_df = self._visitors.read([batch_id])
        min_span, max_span = batch_df.agg(F.min("span"), F.max("span")).first()
        if min_span is None:
            return
        prior_batch_ids = [
            stored_id for stored_id in self._visitors.batches() if stored_id < batch_id
        ]
        changed_keys = prepare_skew_join_lookup(
            batch_df.select(*_AUDIENCE_KEYS).distinct()
        )
        prior_df = self._visitors.read(
            prior_batch_ids, F.col(PARTITION_COLUMN).between(min_span, max_span)
        ).join(changed_keys, _AUDIENCE_KEYS, "left_semi")
        candidates = materialize(
            self._leaders(self._audiences(batch_df.unionByName(prior_df)))
        )
        self._board.upsert(
            batch_id,
            self._leaders(self._board.lookup(candidates).unionByName(candidates)),
        )
        release(candidates)

    def _audiences(self, visitors: DataFrame) -> DataFrame:
        """Return ``n_users`` and ``category`` for each catalog item in every window in which it has visitors."""
        window_counts = F.expr(
            f"array({', '.join(f'sum(getbit(windows, {bit}))' for bit in range(_SPAN_WINDOWS))})"
        )
        distinct_visitors = visitors.groupBy(*_AUDIENCE_KEYS, "user_id").agg(
            F.bit_or("windows").alias("windows")
        )
        return (
            with_category(
                distinct_visitors.groupBy(*_AUDIENCE_KEYS).agg(
                    window_counts.alias("sizes")
                ),
                self._catalog,
            )
            .select(
                *_AUDIENCE_KEYS,
                "category",
                F.posexplode("sizes").alias("bit", "n_users"),
            )
            .filter("n_users > 0")
            .withColumn(
                "window_start",
                (F.col("span") * _SPAN_WINDOWS + F.col("bit")) * self._slide,
            )
        )

    def _leaders(self, visitor_counts: DataFrame) -> DataFrame:
        # Packing the ordering into one decimal lets Spark use hash aggregation instead of sorting all rows.
        top_item = F.max_by("item_id", F.expr(f"n_users * {2**64}BD - item_id"))
        return visitor_counts.groupBy(*self._board.keys).agg(
            top_item.alias("item_id"), F.max("n_users").alias("n_users")
        )
