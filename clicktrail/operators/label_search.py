"""Exact search of a catalog by weighted labels, without scoring every item for every request.

*Candidates* have an ``item_id`` and up to ``max_labels`` sorted, distinct ``item_labels``. *Profiles* have a
``query_id``, sorted ``labels``, their non-negative ``weights`` and ``n_seeds``. A candidate's score is the total
weight of the labels it shares with the profile.

An inverted index lists each candidate under every subset of its labels, including the empty set. A request looks up
only the subsets of its own labels that exist in the index, so its cost depends on the diversity of its seeds rather
than on the catalog size. Each ``label_set`` is identified by a 64-bit hash of its labels, which avoids string keys in
the many intermediate rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.ranking import rank_within, top_k
from clicktrail.operators.requests import take_unseen_items
from clicktrail.partitioning import repartition_for_fanout
from clicktrail.session import run_concurrently
from clicktrail.sources.tables import write_table

ITEMS_PER_PAGE = 256


def subsets(elements: Sequence) -> Iterator[tuple]:
    """Yield all subsets of ``elements`` by increasing size, starting with the empty set."""
    for size in range(len(elements) + 1):
        yield from itertools.combinations(elements, size)


def _empty_label_set() -> Column:
    return F.lit(0).cast("long")


def _append_label(label_set: Column, label: Column) -> Column:
    """Extend a set's hash with a label that sorts after its existing labels. Null labels are ignored."""
    return F.when(label.isNull(), label_set).otherwise(F.xxhash64(label_set, label))


def _explode_label_subsets(candidates: DataFrame, max_labels: int) -> DataFrame:
    """Explode each candidate into one row per label subset by excluding or including each label in turn."""

    def expand_subsets(df: DataFrame, position: int) -> DataFrame:
        variants = F.array(
            "label_set",
            _append_label(F.col("label_set"), F.get("item_labels", position)),
        )
        return df.withColumn("label_set", F.explode(F.array_distinct(variants)))

    return reduce(
        expand_subsets,
        range(max_labels),
        candidates.withColumn("label_set", _empty_label_set()),
    )


class LabelIndex(NamedTuple):
    """Inverted index from ``label_set`` to candidates, in tie-break order: smallest label, then id.

    ``label_sets`` holds the ``n_items`` of each set. ``label_pages`` holds each set's full posting list, so it supports
    requests and results of any length. Each ``page`` has at most ``ITEMS_PER_PAGE`` entries in its ``shortlist`` and
    ``first_labels`` arrays.
    """

    label_sets: DataFrame
    label_pages: DataFrame

    @classmethod
    def write(cls, candidates: DataFrame, max_labels: int, path: str) -> LabelIndex:
        """Build the index and write each table to a subdirectory of ``path`` named after that table."""
        postings = _explode_label_subsets(candidates, max_labels).select(
            "label_set", F.get("item_labels", 0).alias("first_label"), "item_id"
        )

        def write_sets() -> DataFrame:
            return write_table(
                postings.groupBy("label_set").agg(F.count("*").alias("n_items")),
                f"{path}/label_sets",
            )

        def write_pages() -> DataFrame:
            ranked = rank_within(postings, ["label_set"], ["first_label", "item_id"])
            entries = F.sort_array(
                F.collect_list(F.struct("rank", "item_id", "first_label"))
            )
            pages = ranked.groupBy(
                "label_set", _page_number(F.col("rank")).alias("page")
            )
            pages = pages.agg(
                entries["item_id"].alias("shortlist"),
                entries["first_label"].alias("first_labels"),
            )
            return write_table(pages, f"{path}/label_pages")

        return cls(*run_concurrently(candidates.sparkSession, write_sets, write_pages))


def _page_number(rank: Column) -> Column:
    return F.floor((rank - 1) / ITEMS_PER_PAGE)


def _find_matching_label_sets(
    profiles: DataFrame, label_sets: DataFrame, max_labels: int
) -> DataFrame:
    """Join each profile to the rows of ``label_sets`` whose ``label_set`` is a subset of the profile's labels.

    Sets are expanded one label at a time, and those matching no item are pruned at each step. A set's label weights
    are returned in ``weight_0``, ``weight_1`` and so on, padded with nulls beyond its size.
    """
    end = F.size("labels")
    expanded = profiles.withColumns(
        {"label_set": _empty_label_set(), "pick": F.lit(-1)}
    )
    for step in range(max_labels):
        # An index one past the last label leaves the set unchanged.
        expanded = (
            expanded.withColumn(
                "pick", F.explode(F.sequence(F.least(F.col("pick") + 1, end), end))
            )
            .withColumn(
                "label_set", _append_label(F.col("label_set"), F.get("labels", "pick"))
            )
            .withColumn(f"weight_{step}", F.get("weights", "pick"))
            .join(
                label_sets,
                "label_set",
                "inner" if step == max_labels - 1 else "left_semi",
            )
        )
    return expanded.drop("labels", "weights", "pick")


def _label_weight_columns(max_labels: int) -> list[Column]:
    return [F.col(f"weight_{step}") for step in range(max_labels)]


def find_top_matches(
    requests: DataFrame,
    profiles: DataFrame,
    index: LabelIndex,
    max_labels: int,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` unseen candidates per request, ranked by ``score``, then smallest label, then id.

    Every item in a posting list scores at least that set's weight, so only the head of each list is needed. Once
    a single list can fill the result, lower-weight sets are pruned. Builds one query plan with no materialization.
    """
    score = sum(
        (
            F.coalesce(weight, F.lit(0.0))
            for weight in _label_weight_columns(max_labels)
        ),
        F.lit(0.0),
    )
    scan_depth = F.col("n_seeds") + top_n
    score_threshold = F.max(
        F.when(F.col("n_items") >= scan_depth, F.col("score")).otherwise(0.0)
    )
    pages_to_scan = (
        _find_matching_label_sets(profiles, index.label_sets, max_labels)
        .select("query_id", "label_set", "n_seeds", "n_items", score.alias("score"))
        .withColumn("sure_score", score_threshold.over(Window.partitionBy("query_id")))
        .filter(F.col("score") >= F.col("sure_score"))
        .withColumn(
            "page",
            F.explode(
                F.sequence(F.lit(0), _page_number(F.least(scan_depth, "n_items")))
            ),
        )
    )

    def get_first_label(item: Column) -> Column:
        return F.element_at(
            "first_labels", F.array_position("shortlist", item).cast("int")
        )

    candidates = (
        pages_to_scan.join(requests.select("query_id", "item_ids"), "query_id")
        .join(index.label_pages, ["label_set", "page"])
        .withColumn("item_id", take_unseen_items("shortlist", top_n))
        .select(
            "query_id",
            "score",
            "item_id",
            F.transform("item_id", get_first_label).alias("first_label"),
        )
    )
    scored = (
        repartition_for_fanout(candidates, "query_id")
        .select("query_id", "score", F.inline(F.arrays_zip("item_id", "first_label")))
        .groupBy("query_id", "item_id", "first_label")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_k(
        scored,
        ["query_id"],
        [F.desc("score"), "first_label", "item_id"],
        top_n,
        "rec_rank",
    )
    return ranked.select("query_id", "rec_rank", "item_id", "score")


def match_score(item_labels: Column | str) -> Column:
    """Score an item's labels against the profile in the same row."""
    profile = F.map_from_arrays("labels", "weights")
    return F.aggregate(
        item_labels,
        F.lit(0.0),
        lambda acc, label: acc
        + F.coalesce(F.try_element_at(profile, label), F.lit(0.0)),
    )


def count_matches(profiles: DataFrame, index: LabelIndex, max_labels: int) -> DataFrame:
    """Count candidates per profile: in total (``n_all``), above ``target_score`` (``n_higher``) and tied (``n_equal``).

    A set's size counts the items that have at least its labels. Inclusion-exclusion over its subsets converts
    these sizes into counts of the items that share exactly those labels with the profile.
    """
    n_labels = sum(
        (
            weight.isNotNull().cast("int")
            for weight in _label_weight_columns(max_labels)
        ),
        F.lit(0),
    )
    signed_size = F.col("n_items") * (1 - 2 * (n_labels % 2))

    def count_where(predicate) -> Column:
        terms = [
            F.when(predicate(sum(subset, F.lit(0.0))), (-1) ** len(subset)).otherwise(0)
            for subset in subsets(_label_weight_columns(max_labels))
        ]
        return F.sum(signed_size * sum(terms))

    return (
        _find_matching_label_sets(profiles, index.label_sets, max_labels)
        .groupBy("query_id")
        .agg(
            F.max("n_items").alias("n_all"),
            count_where(lambda score: score > F.col("target_score")).alias("n_higher"),
            count_where(lambda score: score == F.col("target_score")).alias("n_equal"),
        )
    )
