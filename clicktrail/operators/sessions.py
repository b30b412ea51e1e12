"""Sessionization of the visit log.

Each user's visits are ordered by ``unix_ts``, then ``event_seq``, and ``gap`` seconds or more of inactivity
starts a new session. Cleaning shuffles a regular user's visits once and does the rest within that partition. A single
shared account can dominate the log, so no window here runs over the raw visits of such a *heavy* user. Instead, time
is bucketed into *slots* of ``gap`` seconds. All of a user's visits in one slot belong to the same session, so session
ids are assigned on one summary row per user and slot, then joined back to the visits.
Very long sessions are handled similarly: visits are sorted within each hour, and hourly summaries link the hours.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clicktrail.errors import require_columns
from clicktrail.functions.times import HOUR, floor_to
from clicktrail.operators.ranking import ordered_list
from clicktrail.partitioning import prepare_skew_join_lookup
from clicktrail.session import apply_defaults

SESSION_GAP = 8 * HOUR
SESSION = ["user_id", "session_id"]
VISIT = ["user_id", "item_id", "unix_ts"]
VISIT_ORDER = ["unix_ts", "event_seq"]

# Users with more visits than this are treated as heavy (skewed keys). The threshold does not affect results.
HEAVY_VISITS = 16_384


def is_complete_visit() -> Column:
    """Check whether a visit has a non-null user, item and timestamp."""
    return (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("unix_ts").isNotNull()
    )


def received_before(unix_ts: int) -> Column:
    """Check whether a visit was received before ``unix_ts``."""
    return F.col("received_at") < F.timestamp_seconds(F.lit(unix_ts))


def filter_complete_visits(visits: DataFrame) -> DataFrame:
    """Keep only visits with a non-null user, item and timestamp."""
    require_columns(visits, [*VISIT, "event_seq"], "the visit log")
    return visits.filter(is_complete_visit())


def visit_sort_key(visits: DataFrame) -> Column:
    """Return a single sort key equivalent to ordering by ``unix_ts``, then ``event_seq``.

    Integer columns are packed into a fixed-width decimal, so Spark can find each group's first or last visit with a
    hash aggregate, whereas a struct forces a sort aggregate. A non-integer ``event_seq`` falls back to the struct.
    """
    if all(
        isinstance(visits.schema[name].dataType, IntegralType) for name in VISIT_ORDER
    ):
        return F.expr(f"unix_ts * {2**64}BD + event_seq")
    return F.struct(*VISIT_ORDER)


def aggregate_time_spans(
    visits: DataFrame, slot: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate visits by user and ``slot`` into ``first_ts``, ``last_ts`` and any ``extra_aggs``."""
    return visits.groupBy("user_id", slot).agg(
        F.min("unix_ts").alias("first_ts"),
        F.max("unix_ts").alias("last_ts"),
        *extra_aggs,
    )


def session_number(gap: Column | int) -> Column:
    """Return a window expression for the 0-based session id of each of a user's ``first_ts`` to ``last_ts`` spans."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    prev_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.count_if(F.col("first_ts") - prev_end_ts >= gap).over(cumulative_window)


def _assign_time_slots(visits: DataFrame, gap: int) -> DataFrame:
    if gap < 1:
        raise ValueError(f"the session gap must be at least one second, not {gap}")
    apply_defaults(visits.sparkSession)
    return (
        filter_complete_visits(visits)
        .drop("session_id")
        .withColumn("_slot", floor_to("unix_ts", gap))
    )


def _sessionize_slots(slotted: DataFrame, gap: int, *extra_aggs: Column) -> DataFrame:
    return aggregate_time_spans(slotted, "_slot", *extra_aggs).withColumn(
        "session_id", session_number(gap)
    )


def _deduplicate_session_visits(sessionized: DataFrame) -> DataFrame:
    """Keep the first visit to each item in each session."""
    sort_key = visit_sort_key(sessionized)
    extra_cols = [
        name
        for name in sessionized.columns
        if name not in (*VISIT, "session_id", "_slot")
    ]
    first_values = (F.min_by(f"`{name}`", sort_key).alias(name) for name in extra_cols)
    return sessionized.groupBy(*SESSION, "item_id").agg(
        F.min("unix_ts").alias("unix_ts"), *first_values
    )


def _clean_by_user(slotted: DataFrame, gap: int, min_items: int) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("unix_ts")
    # The count's window frame includes all visits with the same timestamp, so the order of ties does not matter.
    session_id = F.count_if(
        F.col("unix_ts") - F.lag("unix_ts").over(user_window) >= gap
    ).over(user_window)
    clean = _deduplicate_session_visits(slotted.withColumn("session_id", session_id))
    if min_items < 2:
        return clean
    clean = clean.withColumn(
        "_n_items", F.count("*").over(Window.partitionBy(*SESSION))
    )
    return clean.filter(F.col("_n_items") >= min_items).drop("_n_items")


def _clean_by_slot(slotted: DataFrame, gap: int, min_items: int) -> DataFrame:
    slots = _sessionize_slots(
        slotted,
        gap,
        F.min("item_id").alias("lowest"),
        F.max("item_id").alias("highest"),
    )
    if min_items >= 2:
        # A session has at least two distinct items if its min and max ids differ, which avoids a distinct count.
        session_window = Window.partitionBy(*SESSION)
        has_multiple_items = F.min("lowest").over(session_window) < F.max(
            "highest"
        ).over(session_window)
        slots = slots.withColumn("varied", has_multiple_items).filter("varied")

    # Slots grow with the log, so never broadcast them. The sort-merge join shuffles the log while they are sessionized.
    clean = _deduplicate_session_visits(
        slotted.join(
            slots.select(*SESSION, "_slot").hint("merge"), ["user_id", "_slot"]
        )
    )
    if min_items > 2:
        valid_sessions = (
            clean.groupBy(*SESSION).count().filter(F.col("count") >= min_items)
        )
        clean = clean.join(
            prepare_skew_join_lookup(valid_sessions), SESSION, "left_semi"
        )
    return clean


def clean_visits(
    visits: DataFrame,
    gap: int = SESSION_GAP,
    min_items: int = 2,
    positions: bool = False,
) -> DataFrame:
    """Sessionize visits and keep the first visit to each item in sessions with at least ``min_items`` distinct items.

    The result has all input columns plus ``session_id``, a 0-based per-user index assigned before any session
    is dropped. Gaps are measured before deduplication, so removing a repeat visit never splits a session.
    If ``positions`` is set, ``pos`` is added as in ``with_positions``; only heavy users need another shuffle for it.
    """
    slotted = _assign_time_slots(visits, gap)
    heavy_users = F.broadcast(
        slotted.groupBy("user_id")
        .count()
        .filter(F.col("count") > HEAVY_VISITS)
        .drop("count")
    )
    regular = _clean_by_user(
        slotted.join(heavy_users, "user_id", "left_anti"), gap, min_items
    )
    heavy = _clean_by_slot(
        slotted.join(heavy_users, "user_id", "left_semi"), gap, min_items
    )
    if positions:
        regular = regular.withColumn(
            "pos",
            F.row_number().over(Window.partitionBy(*SESSION).orderBy(*VISIT_ORDER)),
        )
        heavy = with_positions(heavy)
    return regular.unionByName(heavy)


def sessionize(visits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return all complete visits with ``gap_seconds`` since the previous visit, ``new_session`` and ``session_id``.

    Gaps are computed between the distinct timestamps in a slot, of which there are at most ``gap``.
    """
    slotted = _assign_time_slots(visits, gap)
    timestamps = slotted.groupBy("user_id", "_slot", "unix_ts").agg(
        F.min("event_seq").alias("_first_seq")
    )
    slots = _sessionize_slots(slotted, gap).withColumn(
        "before_slot",
        F.lag("last_ts").over(
            Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
        ),
    )
    slot_window = Window.partitionBy("user_id", "_slot").orderBy("unix_ts")
    time_delta = F.col("unix_ts") - F.coalesce("before_second", "before_slot")
    time_deltas = (
        timestamps.withColumn("before_second", F.lag("unix_ts").over(slot_window))
        .join(slots, ["user_id", "_slot"])
        .select(*SESSION, "unix_ts", "_first_seq", time_delta.alias("_pause"))
    )
    gap_seconds = F.when(
        F.col("event_seq") == F.col("_first_seq"), F.col("_pause")
    ).otherwise(0)
    return (
        slotted.join(time_deltas, ["user_id", "unix_ts"])
        .withColumns(
            {
                "gap_seconds": gap_seconds,
                "new_session": F.coalesce(gap_seconds >= gap, F.lit(False)),
            }
        )
        .drop("_slot", "_first_seq", "_pause")
    )


def with_event_time(visits: DataFrame) -> DataFrame:
    """Add ``ts``, the visit's ``unix_ts`` converted to a timestamp."""
    return visits.withColumn("ts", F.timestamp_seconds("unix_ts"))


def _prepare_hourly_window(
    visits: DataFrame,
    keys: Sequence[str],
    hourly_agg: Column,
    carry_fn: Callable[[Column, WindowSpec], Column],
) -> tuple[DataFrame, WindowSpec]:
    """Prepare a window over ``keys`` in visit order, also partitioned by hour so no task holds an entire group.

    ``hourly_agg`` is computed per group and hour. ``carry_fn`` runs over these aggregates in time order, and its result
    is joined to the visits as ``_across``. It should be null for single-hour groups, to keep the joined table small.
    """
    visits = visits.withColumn("_hour", floor_to("unix_ts", HOUR))
    hour_keys = [*keys, "_hour"]
    carryover = carry_fn(F.col("summary"), Window.partitionBy(*keys).orderBy("_hour"))
    hourly = (
        visits.groupBy(*hour_keys)
        .agg(hourly_agg.alias("summary"))
        .select(*hour_keys, carryover.alias("_across"))
    )
    return visits.join(
        hourly.dropna(subset="_across"), hour_keys, "left"
    ), Window.partitionBy(*hour_keys).orderBy(*VISIT_ORDER)


def with_positions(clean: DataFrame) -> DataFrame:
    """Add ``pos``, the 1-based position in the clean session: the rank within the hour plus earlier hours' visits."""

    def prefix_sum(n_visits: Column, window: WindowSpec) -> Column:
        return F.sum(n_visits).over(window.rowsBetween(Window.unboundedPreceding, -1))

    clean, hour_window = _prepare_hourly_window(
        clean, SESSION, F.count("*"), prefix_sum
    )
    pos = F.row_number().over(hour_window) + F.coalesce("_across", F.lit(0))
    return clean.withColumn("pos", pos.cast("int")).drop("_hour", "_across")


def with_next_value(
    visits: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add ``name``, the lead of the non-null ``column`` within ``keys`` in visit order (null for the last visit)."""
    first_value = F.min_by(column, visit_sort_key(visits))
    visits, hour_window = _prepare_hourly_window(
        visits, keys, first_value, lambda value, window: F.lead(value).over(window)
    )
    return visits.withColumn(
        name, F.coalesce(F.lead(column).over(hour_window), "_across")
    ).drop("_hour", "_across")


def summarize_sessions(clean: DataFrame) -> DataFrame:
    """Return one row per session with ``n_visits``, ``start_ts``, ``end_ts``, ``entry_item`` and ``exit_item``."""
    sort_key = visit_sort_key(clean)
    return clean.groupBy(*SESSION).agg(
        F.count("*").alias("n_visits"),
        F.min("unix_ts").alias("start_ts"),
        F.max("unix_ts").alias("end_ts"),
        F.min_by("item_id", sort_key).alias("entry_item"),
        F.max_by("item_id", sort_key).alias("exit_item"),
    )


def session_sequences(clean: DataFrame) -> DataFrame:
    """Return one row per session with ``start_ts``, ``end_ts`` and ``item_ids``, its distinct items in visit order."""
    return clean.groupBy(*SESSION).agg(
        F.min("unix_ts").alias("start_ts"),
        F.max("unix_ts").alias("end_ts"),
        ordered_list("item_id", *VISIT_ORDER).alias("item_ids"),
    )


def transition_counts(clean: DataFrame) -> DataFrame:
    """Count how often (``n``) ``next_id`` directly follows ``item_id`` within a session."""
    transitions = with_next_value(clean, SESSION, "item_id", "next_id").dropna(
        subset="next_id"
    )
    return transitions.groupBy("item_id", "next_id").agg(F.count("*").alias("n"))


def compact_visits(visits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Keep only the first and last visit per user, item and slot.

    These produce the same clean sessions as the full log, regardless of which visits are added later, so they are
    the only state an incremental job needs to retain.
    """
    sort_key = F.struct(*VISIT_ORDER)
    return (
        _assign_time_slots(visits, gap)
        .groupBy("user_id", "_slot", "item_id")
        .agg(F.array_distinct(F.array(F.min(sort_key), F.max(sort_key))).alias("ends"))
        .select("user_id", "item_id", F.inline("ends"))
    )
