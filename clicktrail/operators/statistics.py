"""Summary statistics for clean sessions: lengths, exits, countries and most visited items.

All are derived from two aggregates of the visits: ``sessions``, the output of ``summarize_sessions``, and ``counts``,
the output of ``item_visit_counts``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.dimensions import with_category
from clicktrail.operators.ranking import rank_within, top_k


def session_totals(sessions: DataFrame) -> DataFrame:
    """Return one row with ``n_sessions``, ``n_session_ordinals`` (distinct per-user session ids) and ``avg_length``."""
    by_ordinal = sessions.groupBy("session_id").agg(
        F.count("*").alias("sessions"), F.sum("n_visits").alias("visits")
    )
    return by_ordinal.agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("n_sessions"),
        F.count("*").alias("n_session_ordinals"),
        (F.sum("visits") / F.sum("sessions")).alias("avg_length"),
    )


def session_length_histogram(sessions: DataFrame, bins: int = 10) -> DataFrame:
    """Count sessions in ``bins`` equal-width bins from the minimum to the maximum length, including empty bins.

    Every bin but the last excludes its upper edge. If all lengths are equal, the range is extended by 0.5 on each
    side. If there are no sessions, the range is 0 to 1.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {bins}")
    # V visits yield at most sqrt(2 V) distinct session lengths, so their counts fit in a single row.
    length_counts = sessions.groupBy("n_visits").count()
    length_stats = length_counts.agg(
        F.coalesce(F.min("n_visits"), F.lit(0)).alias("shortest"),
        F.coalesce(F.max("n_visits") - F.min("n_visits"), F.lit(1)).alias("width"),
        F.collect_list(F.struct("n_visits", "count")).alias("lengths"),
    )
    min_length = F.col("shortest")
    length_range = F.col("width")
    bin_no = F.col("bin_no")
    lower_bound = F.when(length_range == 0, min_length - 0.5).otherwise(min_length)

    def get_bin_edge(index):
        return lower_bound + index * F.greatest(length_range, F.lit(1)) / bins

    def add_if_in_bin(acc, entry):
        scaled = F.call_function(
            "div", (entry["n_visits"] - min_length) * bins, length_range
        )
        assigned_bin = F.when(length_range == 0, bins // 2).otherwise(
            F.least(scaled, F.lit(bins - 1))
        )
        return acc + F.when(assigned_bin == bin_no, entry["count"]).otherwise(0)

    return length_stats.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "bin_no",
        get_bin_edge(bin_no).alias("lower_edge"),
        get_bin_edge(bin_no + 1).alias("upper_edge"),
        F.aggregate("lengths", F.lit(0).cast("long"), add_if_in_bin).alias(
            "n_sessions"
        ),
    )


def exit_category_counts(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank categories by number of session exits. Exit items without a category are excluded."""
    by_item = sessions.groupBy(F.col("exit_item").alias("item_id")).count()
    by_category = (
        with_category(by_item, catalog)
        .groupBy("category")
        .agg(F.sum("count").alias("exit_count"))
    )
    # An unpartitioned window is safe here because there is only one row per category.
    rank_window = Window.orderBy(F.desc("exit_count"), "category")
    return by_category.withColumn("exit_rank", F.row_number().over(rank_window))


def user_visit_counts(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Count clean visits for each active user with a known country."""
    counts = sessions.groupBy("user_id").agg(F.sum("n_visits").alias("visit_count"))
    return counts.join(users.dropna(subset="country"), "user_id").select(
        "user_id", "country", "visit_count"
    )


def country_avg_visits(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Rank countries by the mean number of clean visits per active user."""
    by_country = (
        user_visit_counts(sessions, users)
        .groupBy("country")
        .agg(F.count("*").alias("n_users"), F.sum("visit_count").alias("n_visits"))
        .withColumn("avg_visits", F.col("n_visits") / F.col("n_users"))
    )
    # An unpartitioned window is safe here because there is only one row per country.
    rank_window = Window.orderBy(F.desc("avg_visits"), "country")
    return by_country.withColumn("country_rank", F.row_number().over(rank_window))


def item_visit_counts(visits: DataFrame) -> DataFrame:
    """Count clean visits per item as ``visit_count``, including items missing from the catalog."""
    return visits.groupBy("item_id").agg(F.count("*").alias("visit_count"))


def _category_visit_counts(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    return with_category(counts, catalog).select("category", "item_id", "visit_count")


def items_by_visits(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return visited items with ``pos``, their rank within their category by ascending visit count."""
    return rank_within(
        _category_visit_counts(counts, catalog),
        ["category"],
        ["visit_count", "item_id"],
        "pos",
    )


def top_item_per_category(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the most visited item in each category, breaking ties by lowest id."""
    counts = _category_visit_counts(counts, catalog)
    return top_k(counts, ["category"], [F.desc("visit_count"), "item_id"], 1).drop(
        "rank"
    )


def headline_report(
    sessions: DataFrame, catalog: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row with the session totals, the top exit category and the most active country."""
    top_exit = exit_category_counts(sessions, catalog).filter("exit_rank = 1")
    top_country = country_avg_visits(sessions, users).filter("country_rank = 1")
    scalar_subqueries = {
        "exit": top_exit.select(
            F.struct(F.col("category").alias("exit_category"), "exit_count")
        ).scalar(),
        "country": top_country.select(
            F.struct(
                F.col("country").alias("top_country"),
                F.col("avg_visits").alias("top_country_avg"),
            )
        ).scalar(),
    }
    totals = session_totals(sessions)
    return totals.withColumns(scalar_subqueries).select(
        *totals.columns, "exit.*", "country.*"
    )
