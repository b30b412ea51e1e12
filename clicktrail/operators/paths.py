"""Frequent navigation path mining over sessions.

A *path* is a sequence of consecutive cleaned visits. Every subpath of a frequent path is also frequent (the Apriori
property), so paths are built only from frequent subpaths, doubling in length on each pass: a path of more than ``n``
and up to ``2 * n`` items is a *head* of exactly ``n`` items followed by a known *tail*. A path of a thousand items
therefore takes ten passes rather than a thousand.

Occurrences are joined on session and position and reference their path by a numeric id, so no task holds a whole
session and row size is independent of path length.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.sessions import SESSION, VISIT_ORDER, with_positions
from clicktrail.partitioning import prepare_skew_join_lookup
from clicktrail.sources.scratch import materialize, materialize_all, release

_PATH_KEY_COLUMNS = ["n_items", "head", "tail"]


def _find_frequent_items(visits: DataFrame, min_sessions: int) -> list[DataFrame]:
    """Return the frequent single-item paths and their occurrences, using the item id as the path id."""
    visits = materialize(
        visits.select(*SESSION, F.col("item_id").alias("path"), *VISIT_ORDER)
    )
    paths = (
        visits.groupBy("path")
        .agg(F.count("*").alias("n_sessions"))
        .filter(F.col("n_sessions") >= min_sessions)
    )
    lengths = prepare_skew_join_lookup(
        visits.groupBy(*SESSION).agg(F.count("*").alias("length"))
    )
    occurrences = (
        with_positions(visits)
        .join(lengths, SESSION)
        .join(prepare_skew_join_lookup(paths), "path", "left_semi")
    )
    tables = materialize_all(
        paths.selectExpr(
            "1 AS n_items", "path", "string(path) AS item_path", "n_sessions"
        ),
        occurrences.selectExpr(
            *SESSION, "pos", "1 AS n_items", "path", "pos = length AS exits"
        ),
    )
    release(visits)
    return tables


def _extend_paths(occurrences: DataFrame, head_length: int) -> DataFrame:
    """Join each occurrence of ``head_length`` items with every occurrence that immediately follows it."""
    heads = occurrences.filter(F.col("n_items") == head_length).selectExpr(
        *SESSION, "pos", "path AS head"
    )
    tails = occurrences.selectExpr(
        *SESSION,
        f"pos - {head_length} AS pos",
        f"n_items + {head_length} AS n_items",
        "path AS tail",
        "exits",
    )
    return heads.join(tails, [*SESSION, "pos"])


def _filter_frequent_paths(
    candidates: DataFrame, known_paths: DataFrame, head_length: int, min_sessions: int
) -> DataFrame:
    """Keep the frequent candidate paths and assign them ids. A path occurs at most once per cleaned session."""
    path_counts = candidates.groupBy(*_PATH_KEY_COLUMNS).agg(
        F.count("*").alias("n_sessions"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if("exits").alias("n_exits"),
    )
    heads = known_paths.filter(F.col("n_items") == head_length).selectExpr(
        "path AS head", "item_path AS head_text"
    )
    tails = known_paths.selectExpr(
        f"n_items + {head_length} AS n_items", "path AS tail", "item_path AS tail_text"
    )
    return (
        path_counts.filter(F.col("n_sessions") >= min_sessions)
        .join(heads, "head")
        .join(tails, ["n_items", "tail"])
        .withColumns(
            {
                "item_path": F.concat_ws(",", "head_text", "tail_text"),
                "path": F.monotonically_increasing_id(),
            }
        )
        .drop("head_text", "tail_text")
    )


def _union_all(tables: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def find_frequent_paths(clean_visits: DataFrame, min_sessions: int = 10) -> DataFrame:
    """Return every ``item_path`` with ``n_items >= 2`` that occurs in at least ``min_sessions`` sessions.

    ``n_sessions`` and ``n_users`` count the sessions and users that follow the path, and ``n_exits`` the sessions that
    end with it. ``step_rate`` is the conversion rate from the path without its last item to the full path.
    """
    item_paths, item_occurrences = _find_frequent_items(clean_visits, min_sessions)
    paths = [item_paths]
    occurrences = [item_occurrences]
    head_length = 1
    while True:
        candidates = _extend_paths(_union_all(occurrences), head_length)
        paths.append(
            materialize(
                _filter_frequent_paths(
                    candidates, _union_all(paths), head_length, min_sessions
                )
            )
        )
        head_length *= 2
        if paths[-1].filter(F.col("n_items") == head_length).isEmpty():
            break
        occurrences.append(
            materialize(
                candidates.join(paths[-1], _PATH_KEY_COLUMNS).select(
                    item_occurrences.columns
                )
            )
        )
    release(*occurrences)

    prefix_counts = _union_all(paths).selectExpr(
        "item_path AS path_before", "n_sessions AS n_before"
    )
    multi_item_paths = _union_all(paths[1:]).withColumn(
        "path_before", F.expr("substring_index(item_path, ',', n_items - 1)")
    )
    return multi_item_paths.join(prefix_counts, "path_before").selectExpr(
        "item_path",
        "n_items",
        "n_sessions",
        "n_users",
        "n_exits",
        "n_sessions / n_before AS step_rate",
    )
