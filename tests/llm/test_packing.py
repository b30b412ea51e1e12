import itertools
import math
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from clicktrail.llm import tokenizing
from clicktrail.llm.packing import assemble_sequences, best_two_fit, pack_documents
from clicktrail.llm.queries import TOKENIZER, packed_pieces
from clicktrail.llm.texts import map_texts
from clicktrail.llm.tokenizing import CachingEncoder, map_tokens, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    docs_table,
    random_text,
    with_clashing_columns,
)
from tests.support import physical_plan, rows

TEXT_FRAGMENTS = [
    *"aZ1 \n\t\r.,'!\x1c\x85\u00a0\u2003\u3000\u0301éΣß世😀",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request):
    path = resolve_tokenizer_path(request.param)
    return Tokenizer.from_file(path), CachingEncoder(
        Path(path).read_text(encoding="utf-8")
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_fragment_encoding_matches_full_text_encoding(tokenizers, texts):
    tokenizer, encoder = tokenizers
    assert encoder.by_fragments
    assert encoder.encode(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist() == reference_token_ids(tokenizer, texts)


def test_cache_eviction_does_not_change_token_ids(tokenizers, monkeypatch):
    tokenizer, encoder = tokenizers
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
    for seed in range(4):
        assert encoder.encode(
            pa.array([random_text(300, seed)])
        ).to_pylist() == reference_token_ids(tokenizer, [random_text(300, seed)])


def test_caching_new_word_does_not_copy_entire_cache():
    path = resolve_tokenizer_path(TOKENIZER)
    pool = pa.default_memory_pool()
    encoder = CachingEncoder(Path(path).read_text(encoding="utf-8"))
    baseline_bytes = pool.bytes_allocated()
    for seed in range(20):
        encoder.encode(pa.array([random_text(20_000, seed)]))
    texts = [random_text(10, seed) for seed in range(21)]
    cache_bytes = pool.bytes_allocated() - baseline_bytes
    total_bytes_before = pool.total_bytes_allocated()
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        Tokenizer.from_file(path), texts
    )
    assert pool.total_bytes_allocated() - total_bytes_before < cache_bytes / 2


@pytest.fixture
def large_partition(spark):
    """Return a DataFrame of 10 kB texts in a single 12 MB partition."""
    return spark.range(1200, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, ' word') AS text"
    )


def test_map_texts_splits_large_partition_into_small_batches(spark, large_partition):
    batch_bytes = map_texts(
        spark,
        lambda texts: pa.array([texts.get_total_buffer_size()] * len(texts)),
        "long",
    )
    assert large_partition.select(F.max(batch_bytes)).first()[0] < 5_000_000


def test_map_tokens_limits_batches_to_about_four_megabytes(spark, large_partition):
    batch_rows = map_tokens(
        spark,
        resolve_tokenizer_path(TOKENIZER),
        lambda ids: pa.array([len(ids)] * len(ids)),
        "long",
    )
    assert large_partition.select(F.max(batch_rows)).first()[0] <= 420


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = CachingEncoder(tokenizer.to_str())
    texts = ["one, two.\nthree", ""]
    assert not encoder.by_fragments
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def reference_packing(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(remaining.pop(remaining.index(length)))
        available_space = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= available_space
        ]
        if pairs and len(current_bin) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (
                    Counter([*remaining, current_bin.pop()]) - Counter(best_pair)
                ).elements(),
                reverse=True,
            )
            current_bin += best_pair
        bins.append(sorted(current_bin))
    return bins


def planned_bins(lengths, capacity):
    patterns = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def test_replaces_smallest_chunk_with_better_fitting_pair():
    assert planned_bins([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_packing_matches_reference_packing(lengths):
    assert planned_bins(lengths, 20) == reference_packing(lengths, 20)


def test_all_rows_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        random_text(30_000, 0),
        *(random_text(n % 25, n) for n in range(80)),
    ]
    docs = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    docs_df = with_clashing_columns(docs_table(spark, docs), "length", "rank", "piece")
    chunks = pack_documents(
        docs_df, resolve_tokenizer_path(TOKENIZER), capacity=64, with_ids=True
    )

    expected = []
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    for doc_id, text in docs:
        ids = [*reference_token_ids(tokenizer, [text or ""])[0], 0]
        for chunk_index, chunk in enumerate(
            ids[start : start + 64] for start in range(0, len(ids), 64)
        ):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    chunk_index * 64,
                    len(chunk),
                    zlib.crc32(np.array(chunk, "<u4")),
                    tuple(chunk),
                )
            )
    chunk_rows = chunks.collect()
    assert Counter((*row[:5], tuple(row["ids"])) for row in chunk_rows) == Counter(
        expected
    )

    sequences = dict(rows(assemble_sequences(chunks), "sequence_id", "ids"))
    assert all(
        sequences[row["sequence_id"]][row["offset"] :][: row["length"]] == row["ids"]
        for row in chunk_rows
    )
    assert sum(map(len, sequences.values())) == sum(row["length"] for row in chunk_rows)
    assert max(map(len, sequences.values())) == 64


def test_token_ids_are_materialized_once_and_never_sorted(spark, written_plans):
    docs = docs_table(
        spark,
        [
            (1, random_text(90, 1)),
            (1, random_text(90, 1)),
            (1, random_text(90, 2)),
            (None, "a"),
            (None, "b"),
        ],
    )
    chunks = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), capacity=64, with_ids=True
    )
    token_write_plans = [plan for plan in written_plans if re.search(r"\bids#", plan)]
    assert len(token_write_plans) == 1
    assert (
        re.findall("Sort|Exchange", token_write_plans[0].split("ArrowEvalPython")[0])
        == []
    )
    assert re.search(r"Sort|\w+Join", physical_plan(chunks))[0] == "ShuffledHashJoin"
    assert rows(chunks.drop("ids")) == rows(
        pack_documents(docs, resolve_tokenizer_path(TOKENIZER), capacity=64)
    )
    assert all(
        zlib.crc32(np.array(ids, "<u4")) == checksum
        for ids, checksum in rows(chunks, "ids", "ids_crc32")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(docs_table(spark, []), resolve_tokenizer_path(TOKENIZER)).count()
        == 0
    )


def test_sample_corpus_packing_is_near_optimal(spark, data_dir):
    chunks = rows(
        packed_pieces(spark, f"{data_dir}/sf0.01"), "sequence_id", "offset", "length"
    )
    sequence_lengths = Counter()
    for sequence_id, offset, length in chunks:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2048) + 1
