"""Test importance resampling against a pure-Python reference that counts every n-gram."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clicktrail.llm.queries import SAMPLING_SEED, benchmark_like_sample
from clicktrail.llm.queries_sql import BENCHMARK_LIKE_SAMPLE
from clicktrail.llm.resampling import (
    HashedNgrams,
    select_sampled_documents,
    rank_by_importance,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    docs_table,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, rows


def tokenize_words(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def ngram_buckets(text, ngrams):
    words = tokenize_words(text)
    word_ngrams = (
        words[start : start + n]
        for n in range(1, ngrams.max_words + 1)
        for start in range(len(words) - n + 1)
    )
    return [
        zlib.crc32(" ".join(ngram).encode()) % ngrams.n_buckets for ngram in word_ngrams
    ]


def reference_resample(docs, targets, ngrams, percent=10, seed=0):
    features = [ngram_buckets(text, ngrams) for _, text in docs]
    corpus_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in ngram_buckets(text, ngrams)
    )
    corpus_total = corpus_counts.total() + ngrams.n_buckets
    target_total = target_counts.total() + ngrams.n_buckets
    ratios = {
        bucket: (target_counts[bucket] + 1) * corpus_total / ((n + 1) * target_total)
        for bucket, n in corpus_counts.items()
    }
    scored = []
    for (doc_id, _), buckets in zip(docs, features):
        uniform = (
            int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        weight = sum(math.floor(1000 * math.log(ratios[bucket])) for bucket in buckets)
        scored.append(
            [
                doc_id,
                len(buckets),
                weight,
                weight + math.floor(-1000 * math.log(-math.log(uniform))),
                None,
            ]
        )
    eligible = [
        row for row, (_, text) in zip(scored, docs) if len(tokenize_words(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], start=1):
        row[4] = rank
    return Counter(map(tuple, scored))


def test_spans_cover_all_overlapping_ngrams():
    spans = HashedNgrams(max_words=3).spans(b"to be or be")
    expected = [
        "to",
        "be",
        "or",
        "be",
        "to be",
        "be or",
        "or be",
        "to be or",
        "be or be",
    ]
    assert [match[0].decode() for match in spans] == expected


@pytest.mark.parametrize("ngrams", [HashedNgrams(1), HashedNgrams(3, n_buckets=97)])
def test_weights_and_ranks_match_reference_on_edge_cases(spark, ngrams):
    separator_text = "It's UP_to-you: 3.14 ÉÀ×é [x]`y`{z}\x7f@w/9"
    texts = [
        *(random_text(15 + n, n) for n in range(40)),
        *EDGE_CASE_TEXTS,
        separator_text,
        random_text(200_000, "long"),
    ]
    docs = [*enumerate(texts, start=-3), (20, texts[23]), (21, texts[30])]
    targets = [texts[23], texts[23], random_text(300, "target"), None, separator_text]
    docs_df = with_clashing_columns(
        docs_table(spark, docs), "weight", "score", "rank", "histogram", "eligible"
    )
    result = rank_by_importance(
        docs_df.repartition(5),
        docs_table(spark, targets).drop("doc_id"),
        ngrams,
        90,
        seed=7,
    )
    assert Counter(rows(result)) == reference_resample(
        docs, targets, ngrams, 90, seed=7
    )


def test_benchmark_like_sample_matches_reference(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]
    targets = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    result = benchmark_like_sample(spark, folder)
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert Counter(rows(result)) == reference_resample(
        docs, targets, HashedNgrams(1), seed=SAMPLING_SEED
    )
    assert_matches_sql(result, BENCHMARK_LIKE_SAMPLE, folder)


def test_breaks_ties_by_lowest_id_and_samples_proportionally_to_weight(spark):
    """One word is four times as likely in the target as the other, and both are equally common in the corpus."""
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'wanted', 'other') AS text", "1 AS rank"
    )
    ranks = rank_by_importance(
        docs,
        docs_table(spark, ["wanted " * 399 + "other " * 99]),
        percent=5,
        min_words=1,
    )
    sampled_rows = rows(ranks.dropna(), "rank", "score", "doc_id")
    assert len({score for _, score, _ in sampled_rows}) < len(sampled_rows) == 1000
    assert sampled_rows == sorted(sampled_rows, key=lambda row: (-row[1], row[2]))
    sample = select_sampled_documents(docs, ranks)
    assert sample.columns == docs.columns
    assert 750 < sample.filter("text = 'wanted'").count() < 840


def test_empty_tables_and_null_ids(spark):
    text = random_text(30, 0)
    empty_docs = docs_table(spark, [])
    docs = docs_table(spark, [(None, text), (1, text)])
    assert rows(
        rank_by_importance(docs, empty_docs, percent=100), "doc_id", "rank"
    ) == [(None, None), (1, 1)]
    assert rank_by_importance(empty_docs, docs).count() == 0
    with pytest.raises(ValueError, match="percent"):
        rank_by_importance(docs, docs, percent=101)
