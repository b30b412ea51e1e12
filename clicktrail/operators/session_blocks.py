"""Score requests against sessions within each task, to avoid shuffling request-session pairs or item votes.

Requests are hash-partitioned into blocks. Each block receives one copy of the posting list for each of its seeds and
one copy of each session in those lists, no matter how many of its requests share them.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.blocks import (
    best,
    min_block_count,
    dense_rank_ids,
    serialize_table,
    slice_groups_by_cost,
    concat_ranges,
    run_starts,
    unpacked,
)
from clicktrail.operators.requests import SCORE_DECIMALS
from clicktrail.session import expose_package_to_workers
from clicktrail.sources.scratch import materialize

# Target limits on the total ``posting_list_volume`` and the number of seeds per block.
BLOCK_VOLUME = 32_000_000
BLOCK_SEEDS = 1_000_000

_KEY = ["user_id", "start_ts"]
# Memory footprint of one posting list entry, measured in items.
_ENTRY_VOLUME = 4
_ITEMS_AT_ONCE = 1 << 17
_BYTES_AT_ONCE = 1 << 25


def posting_list_volume() -> Column:
    """Return the size of a posting list and all its ``sessions``, measured in items."""
    return F.aggregate(
        "sessions.length",
        F.lit(0).cast("long"),
        lambda acc, length: acc + length + _ENTRY_VOLUME,
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _BYTES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_block_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each coalesced batch's rows by their target ``blocks`` and yield one serialized ``parcel`` per block."""
    for table in _coalesce_batches(batches):
        blocks = pc.list_flatten(table["blocks"]).to_numpy()
        rows = pc.list_parent_indices(table["blocks"]).to_numpy()
        order = np.argsort(blocks, kind="stable")
        table = table.drop_columns("blocks").combine_chunks()
        for start, stop in itertools.pairwise([*run_starts(blocks[order]), len(order)]):
            payload = serialize_table(table.take(rows[order[start:stop]]))
            yield pa.record_batch(
                {
                    "block": pa.array([blocks[order[start]]], pa.int32()),
                    "parcel": [payload],
                }
            )


def _bounds(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's start offset in the flattened array, and its length."""
    lengths = pc.list_value_length(lists).to_numpy()
    return lengths.cumsum() - lengths, lengths


class _PostingLists:
    """Item-to-session inverted index for one block. Items are indexed in id order, and sessions latest first."""

    def __init__(self, lists: pa.Table, sessions: pa.Table):
        postings = pc.list_flatten(lists["sessions"])
        user_ranks, time_ranks = (
            dense_rank_ids(
                pa.chunked_array(
                    [*sessions[name].chunks, *pc.struct_field(postings, name).chunks]
                )
            )
            for name in _KEY
        )
        session_keys, posting_keys = np.split(
            user_ranks - (time_ranks.astype(np.int64) << 32), [len(sessions)]
        )
        latest_first = np.argsort(session_keys)
        self._sessions = session_keys[latest_first].searchsorted(posting_keys)
        self._starts, self._lengths = (
            bound[latest_first] for bound in _bounds(sessions["items"])
        )
        items = pc.list_flatten(sessions["items"])
        self._ids = pc.unique(items).sort()
        self._items = pc.index_in(items, self._ids).to_numpy()
        self._owner_ids = lists["item_id"].combine_chunks()
        self._owners = pc.index_in(self._owner_ids, self._ids).to_numpy()
        self._firsts, self._sizes = _bounds(lists["sessions"])
        self._costs = np.add.reduceat(self._lengths[self._sessions], self._firsts)

    def answers(
        self, requests: pa.RecordBatch, top_n: int, similar: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield recommendations for a batch of requests, in the output schema of ``recommend_in_blocks``."""
        n_seeds = pc.list_value_length(requests["seeds"]).to_numpy()
        lists = (
            pc.index_in(requests["seeds"].flatten(), self._owner_ids)
            .fill_null(-1)
            .to_numpy()
        )
        query_indices = np.repeat(np.arange(len(requests)), n_seeds)[lists >= 0]
        lists = lists[lists >= 0]
        for chunk in slice_groups_by_cost(
            query_indices, self._costs[lists], _ITEMS_AT_ONCE
        ):
            queries, items, scores = self._scores(
                query_indices[chunk], lists[chunk], n_seeds, similar
            )
            top_idx = best(
                queries, np.floor(scores * 10.0**SCORE_DECIMALS + 0.5), top_n
            )
            ranks = (
                np.arange(len(top_idx))
                + 1
                - queries[top_idx].searchsorted(queries[top_idx])
            ).astype(np.int32)
            columns = [
                requests["query_id"].take(queries[top_idx]),
                ranks,
                self._ids.take(items[top_idx]),
                scores[top_idx],
            ]
            yield pa.record_batch(
                columns, names=["query_id", "rec_rank", "item_id", "score"]
            )

    def _scores(
        self,
        query_indices: np.ndarray,
        lists: np.ndarray,
        n_seeds: np.ndarray,
        similar: int,
    ) -> list[np.ndarray]:
        """Return sorted request and unseen-item indices with their scores, given each seed's request and list index."""
        seed_keys = np.sort(query_indices << 32 | self._owners[lists])
        sizes = self._sizes[lists]
        candidates = np.sort(
            np.repeat(query_indices, sizes) << 32
            | self._sessions[concat_ranges(self._firsts[lists], sizes)]
        )
        query_indices, sessions = np.divmod(candidates[run_starts(candidates)], 1 << 32)
        lengths = self._lengths[sessions]
        starts = lengths.cumsum() - lengths
        vote_keys = (
            np.repeat(query_indices, lengths) << 32
            | self._items[concat_ranges(self._starts[sessions], lengths)]
        )
        is_seed = (
            seed_keys.take(seed_keys.searchsorted(vote_keys), mode="clip") == vote_keys
        )
        cosines = np.sqrt(
            np.add.reduceat(is_seed, starts) ** 2 / lengths / n_seeds[query_indices]
        )

        neighbors = best(query_indices, cosines, similar)
        vote_idx = concat_ranges(starts[neighbors], lengths[neighbors])
        weights = np.repeat(cosines[neighbors], lengths[neighbors])
        unique_keys, inverse = np.unique(
            vote_keys[vote_idx][~is_seed[vote_idx]], return_inverse=True
        )
        return [
            *np.divmod(unique_keys, 1 << 32),
            np.bincount(inverse, weights[~is_seed[vote_idx]]),
        ]


def _generate_block_answers(
    batches: Iterable[pa.RecordBatch], top_n: int, similar: int
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    payloads = [
        [payload for batch in batches for payload in batch[kind].drop_null()]
        for kind in ("lists", "sessions")
    ]
    if all(payloads):
        index = _PostingLists(
            *(
                pa.concat_tables(map(unpacked, table_payloads))
                for table_payloads in payloads
            )
        )
        for batch in batches:
            yield from filter(
                len,
                index.answers(
                    batch.select(["query_id", "seeds"]).drop_null(), top_n, similar
                ),
            )


def _estimate_block_count(seeds: DataFrame, lists: DataFrame) -> int:
    volumes = lists.select("item_id", posting_list_volume().alias("volume"))
    seed_counts = seeds.groupBy("item_id").count().join(volumes, "item_id", "left")
    histogram = seed_counts.groupBy("count").agg(
        F.sum("volume").alias("volume"), F.sum("count").alias("n_seeds")
    )
    histogram = histogram.fillna(0).collect()
    seed_blocks = math.ceil(sum(row["n_seeds"] for row in histogram) / BLOCK_SEEDS)
    cores = seeds.sparkSession.sparkContext.defaultParallelism
    return min_block_count(
        [(row["count"], row["volume"]) for row in histogram],
        BLOCK_VOLUME,
        max(cores, seed_blocks),
    )


def recommend_in_blocks(
    requests: DataFrame, lists: DataFrame, sessions: DataFrame, top_n: int, similar: int
) -> DataFrame:
    """Return ``query_id``, ``rec_rank``, ``item_id`` and ``score``, scored from the ``similar`` nearest sessions.

    Requests have distinct ``seeds``; sessions have a ``user_id``, a ``start_ts`` and distinct ``items``. ``lists`` is a
    materialized table mapping each ``item_id`` to its candidate ``sessions``, given as those two keys and a ``length``.
    """
    if min(top_n, similar) < 1:
        raise ValueError(f"a list length must be at least 1, not {min(top_n, similar)}")
    spark = requests.sparkSession
    id_type = dict(lists.dtypes)["item_id"]
    expose_package_to_workers(spark)
    requests = requests.withColumn(
        "seeds", F.transform("seeds", lambda seed: seed.try_cast(id_type))
    )
    seeds = requests.select("query_id", F.explode("seeds").alias("item_id"))
    n_blocks = _estimate_block_count(seeds, lists)
    block_id = F.pmod(F.hash("query_id"), F.lit(n_blocks))
    item_blocks = materialize(
        seeds.groupBy("item_id").agg(
            F.sort_array(F.collect_set(block_id)).alias("blocks")
        )
    )
    lists = lists.join(item_blocks, "item_id")
    distinct_blocks = F.array_distinct(F.flatten(F.collect_list("blocks"))).alias(
        "blocks"
    )
    session_blocks = (
        lists.select("blocks", F.inline("sessions"))
        .repartition(*_KEY)
        .groupBy(*_KEY)
        .agg(distinct_blocks)
    )

    block_inputs = requests.withColumn("block", block_id)
    for kind, df in {
        "lists": lists,
        "sessions": sessions.select(*_KEY, "items").join(session_blocks, _KEY),
    }.items():
        payloads = df.mapInArrow(
            _pack_block_payloads, "block int, parcel binary"
        ).withColumnRenamed("parcel", kind)
        block_inputs = block_inputs.unionByName(payloads, allowMissingColumns=True)
    schema = f"query_id {dict(requests.dtypes)['query_id']}, rec_rank int, item_id {id_type}, score double"
    recommend_fn = partial(_generate_block_answers, top_n=top_n, similar=similar)
    return block_inputs.repartitionById(n_blocks, "block").mapInArrow(
        recommend_fn, schema
    )
