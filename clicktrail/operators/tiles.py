"""Compute pairwise dot products for wide baskets in dense tiles, without materializing a row per pair.

A tile pairs a group of *query* items with a block of *partner* items from the same basket. Their bit sets are streamed
in chunks and accumulated into one dot product matrix, so a task holds only one tile and one chunk in memory,
regardless of the number of baskets.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.membership import WideBasketIndex
from clicktrail.partitioning import repartition_for_fanout
from clicktrail.session import expose_package_to_workers

PARTNERS_PER_TILE = 2048

_QUERIES_PER_TILE = 512
_TILE_KEY_COLUMNS = ["number", "block", "group"]

TileReducer = Callable[[pa.Table, pa.Table, np.ndarray], pa.RecordBatch]


def query_group_count(n_queries: Column) -> Column:
    """Return ``n_groups``, the number of groups to split a block's query items into."""
    return F.ceil(n_queries / _QUERIES_PER_TILE).alias("n_groups")


def _iter_tile_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield ``(tile_key, rows)`` for each chunk of each tile, regrouping sorted rows across batch boundaries."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        keys = np.column_stack([batch[name] for name in (*_TILE_KEY_COLUMNS, "chunk")])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, stop in itertools.pairwise([*starts, len(batch)]):
            yield tuple(keys[start]), batch[start:stop]

    for key, parts in itertools.groupby(
        itertools.chain.from_iterable(map(split_by_key, batches)), lambda run: run[0]
    ):
        yield key[:-1], pa.Table.from_batches([part for _, part in parts])


def _to_dense_matrix(bit_sets: pa.Table, n_baskets: int) -> np.ndarray:
    """Expand each bit set into a row of weights for the chunk's first ``n_baskets`` baskets."""
    if "weights" in bit_sets.column_names:
        return (
            pc.list_flatten(bit_sets["weights"])
            .to_numpy()
            .reshape(len(bit_sets), -1)[:, :n_baskets]
        )
    return ((bit_sets["bits"].to_numpy()[:, None] >> np.arange(n_baskets)) & 1).astype(
        np.float64
    )


def _split_queries_and_partners(chunk: pa.Table) -> tuple[pa.Table, pa.Table]:
    n_partners = len(chunk) - pc.sum(chunk["seeks"]).as_py()
    return chunk[n_partners:], chunk[:n_partners]


def _reduce_tiles(
    batches: Iterable[pa.RecordBatch], chunk_size: int, reducer: TileReducer
) -> Iterator[pa.RecordBatch]:
    for (basket_number, *_), keyed_chunks in itertools.groupby(
        _iter_tile_chunks(batches), lambda chunk: chunk[0]
    ):
        chunks = (_split_queries_and_partners(chunk) for _, chunk in keyed_chunks)
        # The chunk containing the tile's basket sorts first and has a row for every item in the tile.
        queries, partners = next(chunks)
        if not len(queries) or not len(partners):
            continue
        dots = (
            _to_dense_matrix(queries, basket_number % chunk_size + 1)
            @ _to_dense_matrix(partners, basket_number % chunk_size + 1).T
        )
        query_ids = queries["item_id"].to_numpy()
        partner_ids = partners["item_id"].to_numpy()
        for chunk_queries, chunk_partners in chunks:
            if len(chunk_queries) and len(chunk_partners):
                rows = query_ids.searchsorted(chunk_queries["item_id"].to_numpy())
                columns = partner_ids.searchsorted(chunk_partners["item_id"].to_numpy())
                dots[np.ix_(rows, columns)] += (
                    _to_dense_matrix(chunk_queries, chunk_size)
                    @ _to_dense_matrix(chunk_partners, chunk_size).T
                )
        yield reducer(queries, partners, dots)


def map_tiles(
    wide_index: WideBasketIndex,
    queries: DataFrame,
    partners: DataFrame,
    reducer: TileReducer,
    schema: str,
) -> DataFrame:
    """Apply ``reducer(queries, partners, dots)`` to each tile. ``dots`` covers the tile's basket and all wider ones.

    Both inputs need the basket ``number``, a zero-based ``block``, that block's ``n_groups``, ``item_id`` and ``mass``.
    Each query item is compared with all partners in its block. ``reducer`` receives both sides sorted by ``item_id``.
    """
    expose_package_to_workers(queries.sparkSession)
    columns = ["number", "block", "n_groups", "item_id", "mass"]
    chunk_size = wide_index.chunk_size
    combined = queries.select(*columns, F.lit(True).alias("seeks")).union(
        partners.select(*columns, F.lit(False))
    )
    query_group = F.array(F.pmod(F.xxhash64("item_id"), "n_groups"))
    groups = F.when(F.col("seeks"), query_group).otherwise(
        F.sequence(F.lit(0), F.col("n_groups") - 1)
    )
    tile_rows = (
        combined.join(wide_index.bit_sets.drop("chunk_mass"), "item_id")
        .filter(F.col("chunk") * chunk_size <= F.col("number"))
        .withColumn("group", F.explode(groups))
        .drop("n_groups")
    )
    sorted_rows = repartition_for_fanout(
        tile_rows, *_TILE_KEY_COLUMNS
    ).sortWithinPartitions(*_TILE_KEY_COLUMNS, F.desc("chunk"), "seeks", "item_id")
    return sorted_rows.mapInArrow(
        lambda batches: _reduce_tiles(batches, chunk_size, reducer), schema
    )
