"""Find and remove documents that contain benchmark passages, either verbatim or within a small edit distance.

Benchmark items are grouped into blocks of bounded size. Each block is indexed, broadcast and matched against the
corpus in a single pass, without shuffling the corpus.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.qgram_search import MatchRule, PassageIndex, normal_form
from clicktrail.llm.rows import join_decisions
from clicktrail.llm.texts import as_lists, as_structs, map_texts
from clicktrail.operators.ranking import rank_within
from clicktrail.sources.scratch import materialize, release, materialize_and_release
from clicktrail.sources.tables import literal_table

# A block is closed once it reaches this multiple of ``passage_chars``. With 100-char passages, its index is ~45 MB.
BLOCK_PASSAGES = 20_000

_MATCH_FIELDS = "item long, passage long, n_found long, edits long, end long"


def _normalize_benchmark_items(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each distinct normalized ``text`` per ``item_id`` with its ``n_passages``, dropping those with none."""

    def normalize(items: pa.Array) -> pa.Array:
        texts = [normal_form(item) for item in items.to_pylist()]
        counts = [len(rule.shortest_passages(text)) for text in texts]
        return as_structs(
            text=pa.array(texts, pa.string()), n_passages=pa.array(counts, pa.int64())
        )

    normalized = map_texts(
        benchmark.sparkSession, normalize, "struct<text string, n_passages long>"
    )
    return (
        benchmark.select("item_id", F.inline(F.array(normalized)))
        .filter("n_passages > 0")
        .distinct()
    )


def _blocks(texts: DataFrame, block_chars: int) -> Iterator[tuple[int, list[str]]]:
    """Yield the numbered ``texts`` in blocks, each paired with the number of its first ``item``."""
    block, n_chars = [], 0
    for item_number, text in (
        texts.select("item", "text").orderBy("item").toLocalIterator()
    ):
        block.append(text)
        n_chars += len(text)
        if n_chars >= block_chars:
            yield item_number + 1 - len(block), block
            block, n_chars = [], 0
    if block:
        yield item_number + 1 - len(block), block


def _search_block(
    docs: DataFrame, items: list[str], block_offset: int, rule: MatchRule
) -> DataFrame:
    """Find matches for ``items``, which must be sorted by length. Short items use separate indexes in the same pass."""
    groups = [
        (list(group_items), group_rule)
        for group_rule, group_items in itertools.groupby(
            items, lambda item: rule.for_length(len(item))
        )
    ]
    indexes = docs.sparkSession.sparkContext.broadcast(
        [PassageIndex(*group) for group in groups]
    )
    group_offsets = list(
        itertools.accumulate(
            (len(group_items) for group_items, _ in groups), initial=block_offset
        )
    )

    def search(texts: pa.Array) -> pa.ListArray:
        matches_by_index = pa.concat_arrays(
            [index.search(texts) for index in indexes.value]
        )
        positions_by_text = np.arange(len(matches_by_index)).reshape(-1, len(texts)).T
        return as_lists(
            matches_by_index.take(positions_by_text.ravel()),
            np.full(len(texts), positions_by_text.shape[1]),
        )

    matches_col = map_texts(
        docs.sparkSession, search, f"array<array<struct<{_MATCH_FIELDS}>>>"
    )
    matches = docs.select(
        "doc_id", F.posexplode(matches_col).alias("kind", "of_kind")
    ).select("*", F.inline("of_kind"))
    matches = matches.withColumn(
        "item", F.col("item") + F.get(F.lit(group_offsets), "kind")
    )
    matches = materialize(matches.drop("kind", "of_kind"))
    indexes.unpersist()
    return matches


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains a passage of that ``benchmark`` item.

    Matching ignores case, punctuation and whitespace. ``coverage`` is the fraction of the item's passages (one per
    start position) that matched, ``edits`` is the minimum edit distance, and ``match_end`` is the character offset in
    the document at which the last match ends. ``block_passages`` affects only the number of passes.

    Null texts and texts with no letters or digits never match, on either side. All other items are searched for, in
    texts of any length, so remove trivial items such as "yes" from ``benchmark`` first. Rows with the same id count as
    one document or item, and documents with a null id are excluded. Other columns are ignored, and empty input
    produces empty output.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    items = materialize(_normalize_benchmark_items(benchmark, rule))
    texts = materialize(
        rank_within(
            items.select("text").distinct(), [], [F.length("text"), "text"], "item"
        )
    )

    matches = literal_table(docs.sparkSession, [], f"doc_id long, {_MATCH_FIELDS}")
    block_matches = []
    for block_offset, block in _blocks(texts, block_passages * rule.passage_chars):
        block_matches.append(_search_block(docs, block, block_offset, rule))
        matches = matches.union(block_matches[-1])
    passages = F.flatten(
        F.collect_set(F.sequence("passage", F.col("passage") + F.col("n_found") - 1))
    )
    matches = matches.groupBy("doc_id", "item").agg(
        F.array_size(F.array_distinct(passages)).alias("n_found"),
        F.min("edits").alias("edits"),
        F.max("end").alias("end"),
    )

    passage_counts = items.groupBy(F.col("item_id").alias("sized_id")).agg(
        F.sum("n_passages").alias("n_in_item")
    )
    item_lookup = materialize(
        items.join(texts, "text").join(
            passage_counts, F.col("item_id").eqNullSafe(F.col("sized_id"))
        )
    )
    release(items, texts)
    contamination = matches.join(item_lookup, "item").groupBy("doc_id", "item_id")
    coverage = F.sum("n_found") / F.first("n_in_item")
    contamination = contamination.agg(
        coverage.alias("coverage"),
        F.min("edits").alias("edits"),
        F.max("end").alias("match_end"),
    )
    return materialize_and_release(contamination, item_lookup, *block_matches)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows of ``docs`` whose id is reported by ``find_contamination``, preserving all columns."""
    return join_decisions(
        docs, find_contamination(docs, benchmark, rule).select("doc_id"), "left_anti"
    ).select("row.*")
