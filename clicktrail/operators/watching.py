"""Watch time and peak concurrent viewers per item.

A viewing period runs from a visit to the next visit in the same session. A user's visits and an item's viewers are
both partitioned into time slots that can be processed independently, so neither is sorted in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.times import floor_to
from clicktrail.operators.ranking import top_k
from clicktrail.operators.sessions import (
    SESSION_GAP,
    VISIT,
    filter_complete_visits,
    with_next_value,
)
from clicktrail.sources.scratch import materialize


def viewing_periods(visits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Deduplicate complete visits and add ``seconds`` until the next visit (null for the last visit in a session)."""
    deduplicated = (
        filter_complete_visits(visits)
        .groupBy(*VISIT)
        .agg(F.min("event_seq").alias("event_seq"))
    )
    seconds_to_next = F.col("next_ts") - F.col("unix_ts")
    with_next_ts = with_next_value(deduplicated, ["user_id"], "unix_ts", "next_ts")
    return with_next_ts.select(
        *VISIT, F.when(seconds_to_next < gap, seconds_to_next).alias("seconds")
    )


def peak_audiences(periods: DataFrame, slot_seconds: int = SESSION_GAP) -> DataFrame:
    """Return each watched item's peak number of concurrent viewers and the first second it was reached.

    The viewer count is a running sum of start (+1) and end (-1) events within each time slot. A period emits a start
    event in every slot it overlaps, so slots are independent, and each has at most one row per second.
    """
    start = F.col("unix_ts")
    end = F.col("unix_ts") + F.col("seconds")
    slots = F.sequence(
        floor_to(start, slot_seconds),
        floor_to(end - 1, slot_seconds),
        F.lit(slot_seconds),
    )
    start_event = F.struct(
        F.greatest(start, "slot").alias("second"), F.lit(1).alias("change")
    )
    end_event = F.struct(end.alias("second"), F.lit(-1).alias("change"))
    viewer_counts = (
        periods.filter("seconds > 0")
        .withColumn("slot", F.explode(slots))
        .select("item_id", "slot", F.inline(F.array(start_event, end_event)))
        .filter(F.col("second") < F.col("slot") + slot_seconds)
        .groupBy("item_id", "slot", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "viewers",
            F.sum("change").over(
                Window.partitionBy("item_id", "slot").orderBy("second")
            ),
        )
    )
    peaks = top_k(viewer_counts, ["item_id"], [F.desc("viewers"), "second"], 1)
    return peaks.selectExpr("item_id", "viewers AS peak_viewers", "second AS peak_ts")


def watch_time(visits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute ``n_visits``, ``n_timed``, ``watch_seconds``, ``peak_viewers`` and ``peak_ts`` for each item.

    Repeat visits and single-visit sessions are included; ``n_timed`` counts the visits with a known duration.
    Items with no watch time get zero ``watch_seconds`` and ``peak_viewers``, and a null ``peak_ts``.
    """
    periods = materialize(viewing_periods(visits, gap).drop("user_id"))
    totals = periods.groupBy("item_id").agg(
        F.count("*").alias("n_visits"),
        F.count("seconds").alias("n_timed"),
        F.sum("seconds").alias("watch_seconds"),
    )
    return totals.join(peak_audiences(periods, gap), "item_id", "left").fillna(
        0, ["watch_seconds", "peak_viewers"]
    )
