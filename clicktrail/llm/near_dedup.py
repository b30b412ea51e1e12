"""Remove near-duplicate documents with an inverted-index join on MinHash signature coordinates.

Documents with identical shingle sets are deduplicated, and each set is indexed by the *tokens* of its signature. With
tokens sorted by ascending frequency, two sets that reach the match threshold must share one of their leading tokens,
their *prefixes*. Most sets have too few shared tokens to pass this filter, and their texts are not read again.

The remaining sets form candidate groups (the ``crowd`` column), which are hash-partitioned into *cells* of bounded
size. Tasks join one *tile* of one or two cells at a time (see ``signature_index``):

1. Every cell is joined with itself and with the smallest set of its candidate group. A group that spans several cells
   is partitioned twice, so that its cells overlap. This connects near-duplicates, and texts that share a common
   passage, in linear time.
2. The sets in posting lists that still span several components are repartitioned, and their cells are joined with each
   other, so that no edge is missed. Most of them are variants that share tokens without matching. An exact bound on
   their rarest shingles limits the cells a set is compared with, which avoids an all-pairs comparison of the variants.
"""

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.rows import split_by_ids
from clicktrail.llm.signature_index import NearCopyRule, find_tile_components
from clicktrail.llm.texts import as_lists, as_structs, map_texts
from clicktrail.operators.graph import find_component_roots
from clicktrail.operators.ranking import ordered_list
from clicktrail.partitioning import prepare_skew_join_lookup, repartition_for_fanout
from clicktrail.sources.scratch import (
    materialize,
    materialize_all,
    release,
    materialize_and_release,
)

# Upper bounds on the expected number of sets and shingles per cell.
CELL_SETS = 256
CELL_SHINGLES = 1 << 20


def _to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    return as_lists(
        np.concatenate(rows).view(np.int64), np.array([len(row) for row in rows])
    )


def _compute_sketches(rule: NearCopyRule, texts: pa.Array) -> pa.StructArray:
    sets = rule.shingle_sets(texts)
    return as_structs(
        fingerprint=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        n_shingles=np.array([len(shingles) for shingles in sets], np.int64),
        signature=_to_list_array([rule.tokens(shingles) for shingles in sets]),
    )


def _is_matchable() -> Column:
    return F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)


def _deduplicate_shingle_sets(docs: DataFrame, rule: NearCopyRule) -> list[DataFrame]:
    """Return all rows with their set's ``fingerprint``, and one sketch per set with a ``set_id`` and its first row."""
    schema = "struct<fingerprint binary, n_shingles long, signature array<long>>"
    sketch = map_texts(
        docs.sparkSession, functools.partial(_compute_sketches, rule), schema
    )
    sketches = materialize(
        docs.withColumn("sketch", sketch).select("doc_id", "text_hash", "sketch.*")
    )
    sets = (
        sketches.filter(_is_matchable())
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min(F.struct("doc_id", "text_hash")).alias("first"),
            F.first("signature").alias("signature"),
        )
        .select(
            F.monotonically_increasing_id().alias("set_id"),
            "fingerprint",
            "n_shingles",
            "first.*",
            "signature",
        )
    )
    tables = materialize_all(sketches.drop("signature"), sets)
    release(sketches)
    return tables


def _build_prefix_postings(sets: DataFrame, rule: NearCopyRule) -> DataFrame:
    """Return the ``token`` and ``set_id`` of all prefixes. Tokens unique to one set sort first and are omitted."""
    postings = sets.select("set_id", F.explode("signature").alias("token"))
    shared_tokens = materialize(postings.groupBy("token").count().filter("count > 1"))
    prefix = F.slice("tokens", 1, F.array_size("tokens") - rule.min_matches + 1)
    prefixes = (
        postings.join(shared_tokens.hint("shuffle_hash"), "token")
        .groupBy("set_id")
        .agg(ordered_list("token", "count").alias("tokens"))
        .filter(F.array_size("tokens") >= rule.min_matches)
        .select("set_id", F.explode(prefix).alias("token"))
    )
    return materialize_and_release(prefixes, shared_tokens)


def _build_candidate_groups(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each indexed set to a candidate group, keyed by the smallest set in any of its posting lists."""
    sizes = sets.select("set_id", "n_shingles", "doc_id", "text_hash")
    entries = postings.join(sizes, "set_id").select(
        "token", F.struct("n_shingles", "set_id").alias("smallest")
    )
    smallest = prepare_skew_join_lookup(
        entries.groupBy("token").agg(F.min("smallest").alias("smallest"))
    )
    groups = (
        postings.join(smallest, "token")
        .groupBy("set_id")
        .agg(F.min("smallest")["set_id"].alias("crowd"))
    )
    return groups.join(sizes, "set_id")


def _compute_full_sets(
    docs: DataFrame, groups: DataFrame, rule: NearCopyRule
) -> DataFrame:
    """Recompute the ``signature`` and ``shingles`` of every candidate set from the text of its first row."""

    def compute_set_fields(texts: pa.Array) -> pa.StructArray:
        sets = rule.shingle_sets(texts)
        return as_structs(
            signature=_to_list_array([rule.tokens(shingles) for shingles in sets]),
            shingles=_to_list_array(sets),
        )

    set_col = map_texts(
        docs.sparkSession,
        compute_set_fields,
        "struct<signature array<long>, shingles array<long>>",
    )
    first_rows = groups.select("doc_id", "text_hash", "set_id").hint("shuffle_hash")
    candidate_docs, _ = split_by_ids(docs, groups)
    texts = candidate_docs.join(first_rows, ["doc_id", "text_hash"]).select(
        "set_id", "text"
    )
    return (
        texts.dropDuplicates(["set_id"])
        .withColumn("set", set_col)
        .select("set_id", "set.*")
    )


def _with_n_cells(members: DataFrame, cell_sets: int) -> DataFrame:
    weight = F.greatest("n_shingles", F.lit(CELL_SHINGLES // cell_sets))
    cell_counts = members.groupBy("crowd").agg(
        F.ceil(F.sum(weight) / CELL_SHINGLES).alias("n_cells")
    )
    return members.join(prepare_skew_join_lookup(cell_counts), "crowd")


def _assign_cell(seed: int) -> Column:
    """Hash a set to a cell, independently for each ``seed``. A single-cell group gets the same cell for every seed."""
    return F.xxhash64(
        "crowd",
        F.pmod(F.xxhash64("set_id", F.lit(seed)), "n_cells"),
        seed * (F.col("n_cells") - 1),
    )


def _join_tiles(
    visits: DataFrame, full_sets: DataFrame, rule: NearCopyRule
) -> DataFrame:
    """Return the edges found per ``tile``. ``visits`` maps each ``set_id``, with ``cell`` and ``root``, to its tiles."""
    tiles = repartition_for_fanout(
        visits.hint("shuffle_hash").join(full_sets, "set_id"), "tile"
    ).groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: find_tile_components(rule, tile), "node long, root long"
    )


def _route_within_cells(groups: DataFrame) -> DataFrame:
    cells = groups.withColumn(
        "cell", F.explode(F.array(_assign_cell(0), _assign_cell(1)))
    )
    assignments = cells.select(
        F.explode(F.array("set_id", "crowd")).alias("set_id"), "cell"
    ).distinct()
    return assignments.withColumns({"tile": F.col("cell"), "root": F.col("set_id")})


def _find_unresolved_postings(
    postings: DataFrame, assigned_sets: DataFrame
) -> DataFrame:
    """Return the posting lists that span multiple cells and multiple components.

    ``is_stray`` flags the sets outside a list's largest component.
    """
    entries = postings.join(assigned_sets, "set_id")
    unresolved_tokens = (
        entries.groupBy("token", "root")
        .agg(
            F.count("*").alias("n"),
            F.min("home").alias("low"),
            F.max("home").alias("high"),
        )
        .groupBy("token")
        .agg(
            F.expr("max(struct(n, root)).root AS main"),
            F.expr("count(*) > 1 AND min(low) < max(high) AS open"),
        )
        .filter("open")
    )
    is_stray = (F.col("root") != F.col("main")).alias("is_stray")
    return entries.join(prepare_skew_join_lookup(unresolved_tokens), "token").select(
        "token", "set_id", is_stray
    )


def _reindex_by_rare_shingles(
    postings: DataFrame,
    assigned_sets: DataFrame,
    full_sets: DataFrame,
    rule: NearCopyRule,
) -> DataFrame:
    """Reindex the sets in ``postings`` by each shingle that could be the rarest shared one of a cross-component match.

    The intersection then contains at most that shingle and the set's more frequent ones. This bound must reach the
    threshold against the smallest set in the shingle's posting list (the positional filter of Xiao et al., 2008).
    """
    members = (
        assigned_sets.join(postings, "set_id", "left_semi")
        .select("set_id", "root", "n_shingles")
        .hint("shuffle_hash")
    )
    members = materialize(full_sets.drop("signature").join(members, "set_id"))
    shingles = members.select(
        "set_id", "root", "n_shingles", F.explode("shingles").alias("token")
    )
    token_stats = shingles.groupBy("token").agg(
        F.expr("count(*) AS n"), F.expr("min(root) < max(root) AS crosses")
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("set_id").orderBy(F.desc("n"), "token"))
        .cast("long")
    )
    entries = shingles.join(
        prepare_skew_join_lookup(token_stats.filter("crosses")).hint("shuffle_hash"),
        "token",
    )
    entries = entries.select(
        "token", "set_id", "n_shingles", max_overlap.alias("most_shared")
    )

    def can_reach_threshold(union_size: Column) -> Column:
        return 100 * F.col("most_shared") >= rule.percent * union_size

    entries = materialize_and_release(
        entries.filter(can_reach_threshold(F.col("n_shingles"))), members, postings
    )
    min_sizes = prepare_skew_join_lookup(
        entries.groupBy("token").agg(F.min("n_shingles").alias("smallest"))
    )
    candidates = entries.join(min_sizes, "token").filter(
        can_reach_threshold(F.expr("n_shingles + smallest - most_shared"))
    )
    return materialize_and_release(candidates.select("token", "set_id"), entries)


def _route_across_cells(
    postings: DataFrame, assigned_sets: DataFrame, cell_sets: int
) -> DataFrame:
    """Route each set in the unresolved ``postings`` to tiles that pair it with the cells in its posting lists.

    A set flagged ``is_stray`` is paired with every cell in its list, and any other set only with the cells that contain
    flagged sets. Flagged sets are repartitioned into their own cells, so that a few of them do not force a self-join of
    a large group.
    """
    members = (
        postings.groupBy("set_id")
        .agg(F.bool_or("is_stray").alias("strays"))
        .join(assigned_sets, "set_id")
    )
    members = members.select(
        "set_id", "root", "n_shingles", F.xxhash64("crowd", "strays").alias("crowd")
    )
    cells = materialize(
        _with_n_cells(members, cell_sets).select(
            "set_id", "root", _assign_cell(0).alias("cell")
        )
    )

    entries = postings.join(cells, "set_id")
    join_flag = F.explode(F.array(F.lit(True), ~F.col("is_stray"))).alias("is_stray")
    target_cells = entries.select(
        "token", F.col("cell").alias("host"), join_flag
    ).distinct()
    tile = F.xxhash64(F.least("cell", "host"), F.greatest("cell", "host"))
    assignments = entries.join(target_cells, ["token", "is_stray"]).select(
        *cells.columns, tile.alias("tile")
    )
    return materialize_and_release(assignments.distinct(), cells)


def _find_set_components(
    docs: DataFrame, sets: DataFrame, rule: NearCopyRule, cell_sets: int
) -> DataFrame:
    """Return the connected components of matching sets, in the format of ``find_component_roots``."""
    postings = _build_prefix_postings(sets, rule)
    groups = materialize(_build_candidate_groups(postings, sets))
    sized_groups, full_sets = materialize_all(
        _with_n_cells(groups, cell_sets), _compute_full_sets(docs, groups, rule)
    )
    roots = find_component_roots(
        _join_tiles(_route_within_cells(sized_groups), full_sets, rule)
    )

    assigned_sets = sized_groups.join(roots.toDF("set_id", "root"), "set_id", "left")
    assigned_sets = assigned_sets.withColumns(
        {"root": F.coalesce("root", "set_id"), "home": _assign_cell(0)}
    )
    postings = materialize_and_release(
        _find_unresolved_postings(postings, assigned_sets), postings, groups
    )
    if not postings.isEmpty():
        postings = _reindex_by_rare_shingles(postings, assigned_sets, full_sets, rule)
        postings = materialize_and_release(
            _find_unresolved_postings(postings, assigned_sets), postings
        )
    if not postings.isEmpty():
        tile_assignments = _route_across_cells(postings, assigned_sets, cell_sets)
        roots = find_component_roots(
            _join_tiles(tile_assignments, full_sets, rule).union(roots)
        )
        release(tile_assignments)
    release(postings, sized_groups, full_sets)
    return roots


def _assign_components(
    docs: DataFrame, rule: NearCopyRule, cell_sets: int
) -> DataFrame:
    docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    rows, sets = _deduplicate_shingle_sets(docs, rule)
    roots = _find_set_components(docs, sets, rule, cell_sets).toDF("set_id", "root")
    sets_with_roots = sets.join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    min_doc_ids = prepare_skew_join_lookup(
        sets_with_roots.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    )
    labels = materialize_and_release(
        sets_with_roots.join(min_doc_ids, "root").select("fingerprint", "lowest"), sets
    )
    component_id = F.when(_is_matchable(), F.col("lowest")).otherwise(F.col("doc_id"))
    return rows.join(labels, "fingerprint", "left").withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("doc_id"))}
    )


def near_copy_components(
    docs: DataFrame, rule: NearCopyRule = NearCopyRule(), cell_sets: int = CELL_SETS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, which is true if both ids are equal.

    The component id is the lowest ``doc_id`` reachable through verified matches. Words are split on ASCII whitespace
    and shingles are compared by 64-bit hash. A text with fewer words than a shingle is a single shingle, and long texts
    are not truncated. Rows with a null id, a null text or no words match nothing and are kept. Rows that share an id
    are each evaluated on their own text. Other columns are ignored, and empty input gives empty output. ``cell_sets``
    affects only how the work is partitioned.
    """
    return _assign_components(docs, rule, cell_sets).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_copies(docs: DataFrame, rule: NearCopyRule = NearCopyRule()) -> DataFrame:
    """Return the rows of ``docs`` that ``near_copy_components`` marks as ``kept``, with all their columns."""
    duplicates = (
        _assign_components(docs, rule, CELL_SETS)
        .filter(~F.col("kept"))
        .select("doc_id", "text_hash")
    )
    duplicates = materialize(duplicates.distinct())
    candidate_docs, unaffected_docs = split_by_ids(docs, duplicates)
    rows = candidate_docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    return unaffected_docs.union(
        rows.join(duplicates, ["doc_id", "text_hash"], "left_anti").select("row.*")
    )
