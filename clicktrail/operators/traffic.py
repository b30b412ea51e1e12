"""Traffic reports: daily metrics, bounce rates, subtotals, trends and session gap sensitivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.times import HOUR, floor_to, week_start, utc_date
from clicktrail.operators.dimensions import with_category
from clicktrail.operators.ranking import top_k
from clicktrail.operators.sessions import (
    SESSION,
    filter_complete_visits,
    session_number,
    summarize_sessions,
    aggregate_time_spans,
)
from clicktrail.sources.scratch import materialize

COMPARED_GAPS = (HOUR // 2, HOUR, 4 * HOUR, 8 * HOUR, 24 * HOUR)


def _session_lengths_by_gap(visits: DataFrame, gaps: Sequence[int]) -> DataFrame:
    """Compute each session's ``length`` in distinct items, for each inactivity gap.

    All gaps share the same time slots, sized to the shortest gap. An item counts only in the first slot where it
    appears in a session, which avoids sessionizing or duplicating the visits once per gap.
    """
    slotted = filter_complete_visits(visits).withColumn(
        "slot", floor_to("unix_ts", min(gaps))
    )
    slots = aggregate_time_spans(slotted, "slot").select(
        "user_id", "slot", F.array(*map(session_number, gaps)).alias("sessions")
    )
    previous_sessions = F.lag("sessions").over(
        Window.partitionBy("user_id", "item_id").orderBy("slot")
    )

    def count_new_items(index: int, gap: int) -> Column:
        session = F.col("sessions")[index]
        new_items = F.count_if(~session.eqNullSafe(F.col("last_seen_in")[index]))
        return F.struct(
            F.lit(gap).alias("gap_seconds"),
            session.alias("session_id"),
            new_items.alias("new_items"),
        )

    return (
        slotted.select("user_id", "item_id", "slot")
        .distinct()
        .join(slots, ["user_id", "slot"])
        .withColumn("last_seen_in", previous_sessions)
        .groupBy("user_id", "sessions")
        .agg(
            F.array(
                *(count_new_items(index, gap) for index, gap in enumerate(gaps))
            ).alias("parts")
        )
        .select("user_id", F.inline("parts"))
        .groupBy("gap_seconds", *SESSION)
        .agg(F.sum("new_items").alias("length"))
    )


def session_gap_sweep(
    visits: DataFrame, gaps: Sequence[int] = COMPARED_GAPS
) -> DataFrame:
    """For each gap, return the total session count, and the count and lengths of sessions with at least two items."""
    gaps = sorted(set(gaps))
    multi_item_length = F.when(F.col("length") >= 2, F.col("length"))
    stats = (
        _session_lengths_by_gap(visits, gaps)
        .groupBy("gap_seconds")
        .agg(
            F.count("*").alias("n_raw_sessions"),
            F.count(multi_item_length).alias("n_sessions"),
            F.avg(multi_item_length).alias("avg_length"),
            F.max(multi_item_length).alias("max_length"),
        )
    )
    all_gaps = visits.sparkSession.range(1).select(
        F.explode(F.lit(gaps)).alias("gap_seconds")
    )
    return all_gaps.join(stats, "gap_seconds", "left").fillna(
        0, ["n_raw_sessions", "n_sessions"]
    )


def _daily_sessions(sessions: DataFrame) -> DataFrame:
    """Compute the daily session count, mean length and exact median duration from a histogram of durations."""
    day_window = Window.partitionBy("start_date")
    durations = (
        sessions.groupBy("start_date", "seconds")
        .agg(F.count("*").alias("n"), F.sum("n_visits").alias("n_visits"))
        .withColumns(
            {
                "through": F.sum("n").over(day_window.orderBy("seconds")),
                "half": F.sum("n").over(day_window) / 2,
            }
        )
    )
    contains_median = F.col("half").between(
        F.col("through") - F.col("n"), F.col("through")
    )
    return durations.groupBy("start_date").agg(
        F.sum("n").alias("n_sessions"),
        (F.sum("n_visits") / F.sum("n")).alias("avg_length"),
        F.avg(F.when(contains_median, F.col("seconds"))).alias("median_seconds"),
    )


def _daily_users(sessions: DataFrame) -> DataFrame:
    """Count daily active, new and rolling 7-day active users.

    Each active day contributes to the rolling count for seven days, or until the user's next active day if sooner.
    """
    user_window = Window.partitionBy("user_id").orderBy("start_date")
    days_counted = F.least(
        F.datediff(F.lead("start_date").over(user_window), "start_date"), F.lit(7)
    )
    return (
        sessions.select("user_id", "start_date")
        .distinct()
        .withColumns(
            {
                "days": days_counted,
                "is_new": F.lag("start_date").over(user_window).isNull(),
            }
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add("start_date", "age").alias("start_date"))
        .agg(
            F.count_if(F.col("age") == 0).alias("n_users"),
            F.count_if((F.col("age") == 0) & F.col("is_new")).alias("new_users"),
            F.count("*").alias("users_7d"),
        )
    )


def daily_session_stats(clean_visits: DataFrame) -> DataFrame:
    """Return session counts, user counts, mean length and median duration by session start date."""
    sessions = materialize(
        summarize_sessions(clean_visits).select(
            "user_id",
            "n_visits",
            utc_date("start_ts").alias("start_date"),
            (F.col("end_ts") - F.col("start_ts")).alias("seconds"),
        )
    )
    return (
        _daily_sessions(sessions)
        .join(_daily_users(sessions), "start_date")
        .select(
            "start_date",
            "n_sessions",
            "n_users",
            "new_users",
            "users_7d",
            "avg_length",
            "median_seconds",
        )
    )


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention: users first seen in ``cohort_week`` who start a session ``week_no`` weeks later.

    The window functions process only one row per user and week, then one per cohort and week.
    """
    return (
        sessions.select("user_id", week_start(utc_date("start_ts")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .select("cohort_week", "week_no", "cohort_users", "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def category_bounce_rates(first_visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the exit rate (exits per visit) and bounce rate (bounces per entry) for each category.

    ``first_visits`` must be cleaned visits that still include single-item sessions, since those are the bounces.
    """
    visits = materialize(
        first_visits.select(*SESSION, "item_id", "unix_ts", "event_seq")
    )
    bounced_item = F.when(F.col("n_visits") == 1, F.col("entry_item"))
    roles = (
        summarize_sessions(visits)
        .withColumns(
            {
                "entries": F.col("entry_item"),
                "exits": F.col("exit_item"),
                "bounces": bounced_item,
            }
        )
        .unpivot([], ["entries", "exits", "bounces"], "role", "item_id")
        .unionByName(visits.select(F.lit("n_visits").alias("role"), "item_id"))
    )
    measures = ("n_visits", "entries", "exits", "bounces")
    by_item = roles.groupBy("item_id").agg(
        *(F.count_if(F.col("role") == name).alias(name) for name in measures)
    )
    return (
        with_category(by_item, catalog)
        .groupBy("category")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("exit_rate", F.col("exits") / F.col("n_visits"))
        .withColumn("bounce_rate", F.try_divide("bounces", "entries"))
    )


def country_category_totals(
    clean_visits: DataFrame, catalog: DataFrame, users: DataFrame
) -> DataFrame:
    """Count visits, sessions and users by country and category; ``grain`` distinguishes subtotals from null values.

    Visits are rolled up to sessions and then to users, so no grain needs a distinct count.
    """
    by_session = (
        clean_visits.join(catalog.select("item_id", "category"), "item_id", "left")
        .groupingSets([[*SESSION, "category"], SESSION], *SESSION, "category")
        .agg(
            (F.grouping("category") == 0).alias("by_category"),
            F.count("*").alias("n_visits"),
        )
    )
    by_user = by_session.groupBy("user_id", "by_category", "category").agg(
        F.sum("n_visits").alias("n_visits"),
        F.count("*").alias("n_sessions"),
        F.lit(1).alias("n_users"),
    )
    measures = ("n_visits", "n_sessions", "n_users")
    by_country = F.grouping("country") == 0
    grain = (
        F.when(by_country & F.col("by_category"), "both")
        .when(by_country, "country")
        .when(F.col("by_category"), "category")
        .otherwise("all")
    )
    category_keys = ["by_category", "category"]
    totals = (
        by_user.join(users, "user_id", "left")
        .groupingSets(
            [[*category_keys, "country"], category_keys], *category_keys, "country"
        )
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
    )
    grand_total = clean_visits.sparkSession.range(1).select(F.lit("all").alias("grain"))
    return (
        totals.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("grain", "country", "category")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
    )


def trending_items(
    clean_visits: DataFrame, catalog: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` items by week-over-week visit growth for each calendar week and category."""
    item_window = Window.partitionBy("item_id").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(item_window)) == 7
    )
    previous_week_count = F.when(
        is_consecutive_week, F.lag("visit_count").over(item_window)
    ).otherwise(0)
    growing_items = (
        clean_visits.groupBy(
            "item_id", week_start(utc_date("unix_ts")).alias("week_start")
        )
        .agg(F.count("*").alias("visit_count"))
        .withColumn("growth", F.col("visit_count") - previous_week_count)
        .filter("growth > 0")
    )
    group_keys = ["week_start", "category"]
    ranked = top_k(
        with_category(growing_items, catalog),
        group_keys,
        [F.desc("growth"), "item_id"],
        top_n,
        "trend_rank",
    )
    return ranked.select(*group_keys, "trend_rank", "item_id", "visit_count", "growth")
