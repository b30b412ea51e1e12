"""Jobs that clean a visit log and report on its sessions."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from clicktrail.operators import statistics
from clicktrail.operators.dimensions import build_item_catalog, build_user_dimension
from clicktrail.operators.sessions import (
    SESSION,
    SESSION_GAP,
    VISIT_ORDER,
    clean_visits,
    summarize_sessions,
    with_event_time,
    with_positions,
)
from clicktrail.session import run_concurrently
from clicktrail.sources.scratch import materialize, materialize_all
from clicktrail.sources.tables import write_table, write_tables


class AnalysisTables(NamedTuple):
    """Analysis output tables, each stored in a subfolder of the same name."""

    report: DataFrame
    histogram: DataFrame
    item_visits: DataFrame
    top_items: DataFrame


def write_clean_visits(
    visits: DataFrame, path: str, gap: int = SESSION_GAP
) -> DataFrame:
    """Overwrite ``path`` with the cleaned visits: all input columns plus ``session_id``, ``pos`` and ``ts``."""
    return write_table(with_event_time(with_positions(clean_visits(visits, gap))), path)


def write_analysis(
    cleaned_visits: DataFrame,
    catalog: DataFrame,
    users: DataFrame,
    folder: str,
    bins: int = 10,
) -> AnalysisTables:
    """Compute and write the analysis tables. ``cleaned_visits`` is scanned twice, so it should be materialized."""

    def write_session_tables() -> dict[str, DataFrame]:
        sessions = materialize(
            summarize_sessions(cleaned_visits).select(*SESSION, "n_visits", "exit_item")
        )
        report = statistics.headline_report(sessions, catalog, users)
        return write_tables(
            folder,
            report=report,
            histogram=statistics.session_length_histogram(sessions, bins),
        )

    def write_item_tables() -> dict[str, DataFrame]:
        counts = materialize(statistics.item_visit_counts(cleaned_visits))
        ranked_items = statistics.items_by_visits(counts, catalog).orderBy(
            "category", "pos"
        )
        return write_tables(
            folder,
            item_visits=ranked_items,
            top_items=statistics.top_item_per_category(counts, catalog),
        )

    session_tables, item_tables = run_concurrently(
        cleaned_visits.sparkSession, write_session_tables, write_item_tables
    )
    return AnalysisTables(**session_tables, **item_tables)


def analyze(
    visits: DataFrame,
    items: DataFrame,
    users: DataFrame,
    folder: str,
    gap: int = SESSION_GAP,
    bins: int = 10,
) -> AnalysisTables:
    """Clean the raw inputs and write the analysis tables. Conflicting item or user rows fail before any output."""
    cleaned_visits = clean_visits(visits, gap).select(*SESSION, "item_id", *VISIT_ORDER)
    return write_analysis(
        *materialize_all(
            cleaned_visits, build_item_catalog(items), build_user_dimension(users)
        ),
        folder,
        bins
    )
