"""Self-join a corpus on the Jaccard similarity of word shingles, with Bayesian pruning of candidate pairs.

Documents with identical shingle sets are deduplicated first. MinHash LSH assigns the rest to buckets, but buckets are
never expanded into pairs. Instead, documents that share buckets are grouped into *cells* of bounded size, and each pair
of cells that share a bucket forms a *tile*. Each document pair belongs to exactly one tile, where it is generated,
pruned and verified with array operations. For clustering, a tile emits only edge counts and a spanning forest, so a
large group of near duplicates is distributed across many tasks and its pairs are never materialized as rows.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.minhash import MinHashRule, exact_jaccard
from clicktrail.llm.rows import split_by_ids, tie_breaker
from clicktrail.llm.texts import as_lists, as_structs, map_texts
from clicktrail.operators.graph import find_component_roots
from clicktrail.partitioning import prepare_skew_join_lookup, repartition_for_fanout
from clicktrail.sources.scratch import materialize, release, materialize_and_release

# Soft limits on the number of documents and shingles per cell.
MAX_CELL_DOCS = 768
MAX_CELL_SHINGLES = 1 << 20

_SKETCH_SCHEMA = "struct<fingerprint binary, n_shingles long, buckets array<long>>"
_VERIFICATION_SCHEMA = "struct<shingles array<long>, signature array<int>>"


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _compute_sketches(rule: MinHashRule, texts: pa.Array) -> pa.StructArray:
    shingle_sets = rule.shingle_sets(texts)
    return as_structs(
        fingerprint=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        ),
        n_shingles=np.array([len(shingles) for shingles in shingle_sets], np.int64),
        buckets=_matrix_to_list_array(rule.band_keys(rule.signatures(shingle_sets))),
    )


def _compute_verification_data(rule: MinHashRule, texts: pa.Array) -> pa.StructArray:
    shingle_sets = rule.shingle_sets(texts)
    return as_structs(
        shingles=as_lists(
            np.concatenate(shingle_sets).view(np.int64),
            np.array([len(shingles) for shingles in shingle_sets]),
        ),
        signature=_matrix_to_list_array(rule.signatures(shingle_sets).view(np.int32)),
    )


def _find_tile_edges(
    rule: MinHashRule, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return matching row index pairs and their similarity, across a tile's two cells or within its single cell."""
    cells = tile["cell"].to_numpy()
    left = np.flatnonzero(cells == cells.min())
    right = np.flatnonzero(cells == cells.max())
    signatures = (
        tile["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint32)
        .reshape(len(tile), -1)
    )
    band_keys = rule.band_keys(signatures).T
    shares_bucket = (band_keys[:, left, None] == band_keys[:, None, right]).any(axis=0)
    left_idx, right_idx = np.nonzero(
        np.triu(shares_bucket, 1) if cells.min() == cells.max() else shares_bucket
    )
    pairs = rule.prune(signatures, np.column_stack([left[left_idx], right[right_idx]]))
    similarity = exact_jaccard(tile["shingles"].combine_chunks(), pairs)
    return pairs[similarity >= rule.threshold], similarity[similarity >= rule.threshold]


def _list_edges(rule: MinHashRule, tile: pa.Table) -> pa.Table:
    edges, similarity = _find_tile_edges(rule, tile)
    ids = tile["doc_id"].to_numpy()[edges]
    return pa.table(
        {"doc_a": ids.min(axis=1), "doc_b": ids.max(axis=1), "similarity": similarity}
    )


def _summarize_edges(rule: MinHashRule, tile: pa.Table) -> pa.Table:
    """Return each matched document's neighbor count and connected component root within the tile."""
    edges, _ = _find_tile_edges(rule, tile)
    degrees = np.bincount(
        edges.ravel(), tile["copies"].to_numpy()[edges[:, ::-1]].ravel(), len(tile)
    ).astype(np.int64)
    roots = np.arange(len(tile))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    ids = tile["doc_id"].to_numpy()
    return pa.table(
        {"doc_id": ids, "joined_to": ids[roots], "n_links": degrees}
    ).filter(degrees > 0)


def _deduplicate_shingle_sets(
    docs: DataFrame, rule: MinHashRule
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and a mapping from each document to its ``original``.

    A set's ``original`` is its lowest ``doc_id``, which also identifies its sketch.
    """
    sketch = map_texts(
        docs.sparkSession, functools.partial(_compute_sketches, rule), _SKETCH_SCHEMA
    )
    sketches = materialize(
        docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), sketch.alias("sketch")
        )
        .groupBy("doc_id")
        .agg(F.min_by("sketch", "text_hash").alias("sketch"))
        .select("doc_id", "sketch.*")
    )
    unique_sketches = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min(F.struct("doc_id", "n_shingles", "buckets")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("fingerprint", "first.*", "copies")
    )
    canonical_ids = unique_sketches.select(
        "fingerprint", F.col("doc_id").alias("original"), "copies"
    )
    membership = sketches.join(canonical_ids, "fingerprint", "left").select(
        "doc_id",
        F.coalesce("original", "doc_id").alias("original"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )
    return unique_sketches, materialize_and_release(membership, sketches)


def _assign_cells(sketches: DataFrame, cell_docs: int) -> DataFrame:
    """Assign a ``cell`` to each shingle set that shares a bucket, and list the cells in its buckets as ``meets``.

    Sets are grouped by the lowest id in any of their buckets, and large groups are hash-partitioned into several cells.
    """
    doc_buckets = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("anchor"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    doc_buckets = materialize(
        doc_buckets.join(prepare_skew_join_lookup(shared_buckets.drop("n")), "bucket")
    )

    doc_anchors = doc_buckets.groupBy("doc_id").agg(F.min("anchor").alias("anchor"))
    doc_anchors = materialize(
        doc_anchors.join(sketches.select("doc_id", "n_shingles", "copies"), "doc_id")
    )
    doc_weight = F.greatest(F.col("n_shingles"), F.lit(MAX_CELL_SHINGLES // cell_docs))
    cell_counts = doc_anchors.groupBy("anchor").agg(
        F.ceil(F.sum(doc_weight) / MAX_CELL_SHINGLES).alias("parts")
    )
    cell = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), "parts")).alias("cell")
    assignments = materialize_and_release(
        doc_anchors.join(prepare_skew_join_lookup(cell_counts), "anchor").select(
            "doc_id", "copies", cell
        ),
        doc_anchors,
    )

    bucket_cells = (
        doc_buckets.join(assignments, "doc_id").select("bucket", "cell").distinct()
    )
    candidate_cells = (
        doc_buckets.join(bucket_cells, "bucket")
        .groupBy("doc_id")
        .agg(F.collect_set("cell").alias("meets"))
    )
    return materialize_and_release(
        assignments.join(candidate_cells, "doc_id"), doc_buckets, assignments
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one ``row`` struct per ``doc_id``, choosing the lowest text hash and breaking ties by row hash."""
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("text_hash", tie_breaker(F.col("row")))
    )
    return rows.withColumn("rank", rank).filter("rank = 1").select("doc_id", "row")


def _map_tiles(
    docs: DataFrame,
    rule: MinHashRule,
    cell_docs: int,
    tile_fn: Callable[[MinHashRule, pa.Table], pa.Table],
    schema: str,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``tile_fn`` to every tile and return the results along with each document's shingle set membership."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    unique_sketches, membership = _deduplicate_shingle_sets(docs, rule)
    assignments = _assign_cells(unique_sketches, cell_docs)
    release(unique_sketches)

    verification_data = map_texts(
        docs.sparkSession,
        functools.partial(_compute_verification_data, rule),
        _VERIFICATION_SCHEMA,
    )
    candidate_docs, _ = split_by_ids(docs, assignments)
    assigned_docs = (
        _deduplicate_by_id(candidate_docs)
        .select("row.*")
        .join(assignments.hint("shuffle_hash"), "doc_id")
    )
    tile_rows = (
        assigned_docs.select(
            "doc_id", "copies", "cell", "meets", verification_data.alias("evidence")
        )
        .select(
            "doc_id", "copies", "cell", "evidence.*", F.explode("meets").alias("met")
        )
        .withColumns({"low": F.least("cell", "met"), "high": F.greatest("cell", "met")})
    )
    tiles = repartition_for_fanout(tile_rows, "low", "high").groupBy("low", "high")
    return (
        materialize_and_release(
            tiles.applyInArrow(lambda tile: tile_fn(rule, tile), schema), assignments
        ),
        membership,
    )


def find_similar_pairs(
    docs: DataFrame, rule: MinHashRule = MinHashRule(), cell_docs: int = MAX_CELL_DOCS
) -> tuple[DataFrame, DataFrame]:
    """Return matching pairs ``doc_a < doc_b`` of distinct shingle sets with their ``similarity``, and set membership.

    Each set is identified by its lowest document id. The membership table maps every ``doc_id`` to that ``original``
    and its number of ``copies``. Nulls, empty texts and duplicate ids are handled as in ``cluster_near_duplicates``.
    """
    return _map_tiles(
        docs, rule, cell_docs, _list_edges, "doc_a long, doc_b long, similarity double"
    )


def cluster_near_duplicates(
    docs: DataFrame, rule: MinHashRule = MinHashRule(), cell_docs: int = MAX_CELL_DOCS
) -> DataFrame:
    """Return each ``doc_id`` with ``class_id`` (the lowest id in its connected component) and ``n_links`` (its degree).

    Exact duplicates count as edges. Null texts and texts with no words match nothing. Rows with the same id count as
    one document, whose text is chosen deterministically, and rows with a null id are dropped. Other columns are
    ignored, and empty input produces empty output. ``cell_docs`` affects only how the work is partitioned.
    """
    schema = "doc_id long, joined_to long, n_links long"
    edge_summaries, membership = _map_tiles(
        docs, rule, cell_docs, _summarize_edges, schema
    )
    roots = find_component_roots(edge_summaries.select("doc_id", "joined_to")).toDF(
        "original", "root"
    )
    external_degrees = edge_summaries.groupBy(F.col("doc_id").alias("original")).agg(
        F.sum("n_links").alias("outside")
    )
    return membership.join(
        prepare_skew_join_lookup(external_degrees.join(roots, "original", "left")),
        "original",
        "left",
    ).select(
        "doc_id",
        F.coalesce("root", "original").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: MinHashRule = MinHashRule()
) -> DataFrame:
    """Keep one row of ``docs`` for the lowest id in each near-duplicate cluster, preserving all columns.

    All rows with a null id are kept. Rows with the same id are deduplicated deterministically, even if their texts are
    equal. Documents with a unique id and no lower-id near duplicate pass through without a shuffle.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    ids_to_drop = materialize(
        cluster_near_duplicates(docs, rule)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    duplicate_ids = (
        docs_with_id.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    docs_to_deduplicate, passthrough_docs = split_by_ids(
        docs_with_id, ids_to_drop.union(duplicate_ids)
    )
    deduplicated_docs = (
        _deduplicate_by_id(docs_to_deduplicate)
        .join(ids_to_drop.hint("shuffle_hash"), "doc_id", "left_anti")
        .select("row.*")
    )
    return passthrough_docs.union(deduplicated_docs).union(
        docs.filter(F.col("doc_id").isNull())
    )
