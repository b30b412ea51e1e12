"""Parquet tables sorted by key, for key lookups without a full scan.

Parquet stores min/max statistics for every row group and page. In a sorted table these ranges do not overlap,
so a read with a pushed-down key filter fetches only the footers and about one page per key and column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.session import IN_FILTER_PUSHDOWN_THRESHOLD, apply_defaults
from clicktrail.sources.tables import write_table

# Maximum number of keys to push down as a filter. Larger lookups use a full scan and join, with the same result.
MAX_FILTER_KEYS = 4096

# Use small pages, and disable dictionary encoding so that reading a page does not also fetch a dictionary.
_LAYOUT = {"parquet.page.row.count.limit": "512", "parquet.enable.dictionary": "false"}


def write_sorted(df: DataFrame, path: str, sort_columns: Sequence[str]) -> DataFrame:
    """Like ``write_table``, but sorted by ``sort_columns``. Secondary columns spread a hot key over several files."""
    return write_table(df.orderBy(*sort_columns), path, **_LAYOUT)


def _binary_search_sql(column: str, keys: list[int]) -> str:
    """Build a SQL predicate that tests whether ``column`` is in the sorted ``keys`` with O(log n) comparisons."""
    if len(keys) <= IN_FILTER_PUSHDOWN_THRESHOLD:
        return (
            f"{column} IN ({', '.join(f'{key}L' for key in keys)})" if keys else "false"
        )
    middle = len(keys) // 2
    lower = _binary_search_sql(column, keys[:middle])
    upper = _binary_search_sql(column, keys[middle:])
    return f"({column} < {keys[middle]}L AND {lower} OR {column} >= {keys[middle]}L AND {upper})"


def build_key_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate on the integer column ``key`` that matches at least the values in ``keys_df``."""
    apply_defaults(keys_df.sparkSession)
    keys = (
        keys_df.select(F.col(key).cast("long"))
        .dropna()
        .distinct()
        .take(MAX_FILTER_KEYS + 1)
    )
    return F.expr(
        _binary_search_sql(f"`{key}`", sorted(row[0] for row in keys))
        if len(keys) <= MAX_FILTER_KEYS
        else "true"
    )


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a table sorted by ``key`` to the keys in ``keys_df``, which is evaluated twice."""
    return table.filter(build_key_filter(keys_df, key)).join(keys_df, key, "left_semi")
