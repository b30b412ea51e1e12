"""Reporting queries for sessions, traffic and input data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.jobs.analysis import analyze
from clicktrail.operators import sketches, statistics, traffic
from clicktrail.operators.audit import audit_inputs
from clicktrail.operators.paths import find_frequent_paths
from clicktrail.operators.sessions import clean_visits, summarize_sessions
from clicktrail.operators.watching import watch_time
from clicktrail.plans.inputs import Inputs
from clicktrail.sources.other_logs import json_log_visits
from clicktrail.sources.scratch import materialize, scratch_path
from clicktrail.sources.tables import write_table


def analysis_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a one-row summary: session count, mean session length, top exit category and top country."""
    inputs = Inputs(spark, sf_dir)
    return analyze(
        inputs.visits, inputs.items, inputs.users, scratch_path(spark, "analysis")
    ).report


def session_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a histogram of cleaned session lengths with ten equal-width bins."""
    return statistics.session_length_histogram(Inputs(spark, sf_dir).sessions)


def exit_category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank categories by exit count across cleaned sessions."""
    inputs = Inputs(spark, sf_dir)
    return statistics.exit_category_counts(inputs.sessions, inputs.catalog)


def user_visit_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's cleaned visit count and country."""
    inputs = Inputs(spark, sf_dir)
    return statistics.user_visit_counts(inputs.sessions, inputs.directory)


def country_avg_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank countries by the average number of cleaned visits per user."""
    inputs = Inputs(spark, sf_dir)
    return statistics.country_avg_visits(inputs.sessions, inputs.directory)


def items_by_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all visited items within each category by ascending visit count."""
    inputs = Inputs(spark, sf_dir)
    return statistics.items_by_visits(
        statistics.item_visit_counts(inputs.clean), inputs.catalog
    )


def top_item_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most visited item in each category."""
    inputs = Inputs(spark, sf_dir)
    return statistics.top_item_per_category(
        statistics.item_visit_counts(inputs.clean), inputs.catalog
    )


def json_log_exit_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count exits by part type for a generic event log that stores the part key in the JSON field ``k``."""
    inputs = Inputs(spark, sf_dir)
    visits = materialize(json_log_visits(inputs.table("events"), "k"))
    parts = inputs.table("part").select(
        F.col("p_partkey").alias("item_id"), F.col("p_type").alias("category")
    )
    return statistics.exit_category_counts(
        summarize_sessions(clean_visits(visits)), parts
    ).drop("exit_rank")


def input_quality_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count input rows with data quality issues and the visits dropped by each cleaning step."""
    inputs = Inputs(spark, sf_dir)
    return audit_inputs(inputs.visits, inputs.items, inputs.users)


def session_gap_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare session counts and lengths for inactivity gaps from 30 minutes to one day."""
    return traffic.session_gap_sweep(Inputs(spark, sf_dir).visits)


def daily_session_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily session counts, new users, rolling 7-day active users, session length and duration."""
    return traffic.daily_session_stats(Inputs(spark, sf_dir).clean)


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly retention rates, with users grouped into cohorts by the week of their first session."""
    return traffic.cohort_retention(Inputs(spark, sf_dir).sessions)


def category_bounce_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exit and bounce rates per category, including single-visit sessions."""
    inputs = Inputs(spark, sf_dir)
    return traffic.category_bounce_rates(
        clean_visits(inputs.visits, min_items=1), inputs.catalog
    )


def country_category_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count visits, sessions and users by country and category, including all subtotals."""
    inputs = Inputs(spark, sf_dir)
    return traffic.country_category_totals(
        inputs.clean, inputs.catalog, inputs.directory
    )


def trending_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three items per week and category by week-over-week visit growth."""
    inputs = Inputs(spark, sf_dir)
    return traffic.trending_items(inputs.clean, inputs.catalog)


def frequent_click_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find click paths of any length that occur in at least ten sessions, with step rates and exit counts."""
    return find_frequent_paths(Inputs(spark, sf_dir).clean)


def performer_watch_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute total watch time and peak concurrent viewers per item."""
    return watch_time(Inputs(spark, sf_dir).visits)


def approx_audience_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct users per category from persisted daily sketches."""
    inputs = Inputs(spark, sf_dir)
    daily_sketches = sketches.daily_audience_sketches(inputs.visits, inputs.catalog)
    return sketches.audience_sizes(
        write_table(daily_sketches, scratch_path(spark, "audience_sketches"))
    )


def approx_session_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of session length and duration per country."""
    inputs = Inputs(spark, sf_dir)
    return sketches.session_quantiles(inputs.clean, inputs.directory)


def approx_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find users and items that account for at least 0.5% of raw visits, such as shared accounts and bots."""
    return sketches.heavy_hitters(Inputs(spark, sf_dir).visits)
