"""Tests for text statistics and the rule-based and classifier-based quality filters that use them."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktrail.llm.additive_model import AdditiveModel, BoostingParams
from clicktrail.llm.isolation_forest import IsolationForest
from clicktrail.llm.quality_classifier import QualityClassifier
from clicktrail.llm.quality_rules import (
    REPORTED_COUNTS,
    calibrate_threshold,
    apply_quality_rules,
)
from clicktrail.llm.queries import held_out, quality_scores, rule_verdicts
from clicktrail.llm.text_statistics import text_counts
from clicktrail.sources.tables import literal_table, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    docs_table,
    labels_table,
    mixed_quality_corpus,
    random_text,
    with_clashing_columns,
)
from tests.support import rows


def counted_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


TEXT_FRAGMENTS = [
    "a ",
    "a b c d e ",
    "a\n",
    "\n",
    "\r",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    "\u00a0",
    "#",
    "<é>",
    "😀",
    "\0",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_text_counts_match_reference(texts):
    counts = text_counts(pa.array(texts))
    assert list(zip(*(counts[name] for name in REPORTED_COUNTS))) == list(
        map(counted_by_hand, texts)
    )


def test_isolation_forest_detects_outliers():
    inliers = np.random.default_rng(0).normal(size=(2000, 3))
    forest = IsolationForest.fit(inliers, n_trees=100, tree_rows=128, seed=0)
    assert np.median(forest.anomaly_scores(inliers)) < 0.5
    assert forest.anomaly_scores(np.array([[5.0, -5.0, 0.0]]))[0] > np.quantile(
        forest.anomaly_scores(inliers), 0.99
    )


def test_anomaly_scores_match_reference():
    """Each tree is fit on all rows, so its splits can be replayed on them. Identical rows are never separated."""
    training_rows = np.random.default_rng(0).integers(4, size=(16, 2)).astype(float)
    forest = IsolationForest.fit(training_rows, n_trees=20, tree_rows=16, seed=0)

    def average_path_length(n_rows):
        return 2 * sum(1 / k for k in range(1, n_rows)) - 2 * (n_rows - 1) / n_rows

    def path_length(row, features, thresholds):
        node_rows, node, depth = training_rows, 1, 0
        while depth < 4 and len(np.unique(node_rows, axis=0)) > 1:
            goes_right = row[features[node]] > thresholds[node]
            node_rows = node_rows[
                (node_rows[:, features[node]] > thresholds[node]) == goes_right
            ]
            node, depth = 2 * node + goes_right, depth + 1
        return depth + average_path_length(len(node_rows))

    test_points = np.vstack([training_rows, [[9.0, -9.0]]])
    lengths = [
        np.mean([path_length(row, *tree) for tree in zip(forest.features, forest.cuts)])
        for row in test_points
    ]
    assert forest.anomaly_scores(test_points) == pytest.approx(
        2 ** (-np.array(lengths) / average_path_length(16))
    )


def test_base_rules_fail_just_beyond_thresholds(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        f"a b c d e {make_distinct_words(39)} a b c d e",
        f"a b c d e {make_distinct_words(40)} a b c d e",
    ]
    result = apply_quality_rules(docs_table(spark, texts), labels_table(spark, []))
    result_rows = rows(
        result, "doc_id", "base_failed", "kept", "anomaly_score", "threshold"
    )
    assert [failed for _, failed, *_ in result_rows] == [True, False, True, False]
    assert all(
        kept == (not failed and score < threshold)
        for _, failed, kept, score, threshold in result_rows
    )


def test_learning_an_interaction_requires_pairwise_terms():
    points = np.random.default_rng(0).uniform(-1, 1, size=(4000, 4))
    labels = ((points[:, 1] > 0.3) != (points[:, 3] > -0.2)).astype(float)

    def accuracy(model):
        return ((model.probabilities(points[3000:]) >= 0.5) == labels[3000:]).mean()

    pairwise_model = AdditiveModel.fit(
        points[:3000], labels[:3000], BoostingParams(n_pairs=1)
    )
    assert (1, 3) in pairwise_model.tables and accuracy(pairwise_model) > 0.95
    assert (
        accuracy(
            AdditiveModel.fit(points[:3000], labels[:3000], BoostingParams(n_pairs=0))
        )
        < 0.9
    )


def test_additive_model_probabilities_match_reference():
    points = np.random.default_rng(1).normal(size=(500, 3))
    model = AdditiveModel.fit(
        points,
        (points[:, 0] * points[:, 1] > points[:, 2]).astype(float),
        BoostingParams(n_pairs=2),
    )
    test_points = np.vstack([points[:50], [[-99, 0, 99]]])
    for point, probability in zip(test_points, model.probabilities(test_points)):
        bins = [
            sum(edge < value for edge in edges)
            for value, edges in zip(point, model.edges)
        ]
        terms = [
            table[tuple(bins[feature] for feature in features)]
            for features, table in model.tables.items()
        ]
        assert probability == pytest.approx(
            1 / (1 + np.exp(-model.intercept - sum(terms)))
        )


def test_threshold_is_calibrated_from_labels(spark):
    scored = literal_table(
        spark,
        enumerate([0.4, 0.5205, 0.5505, 0.7005, 0.8]),
        "doc_id long, anomaly_score double",
    )
    for labels, threshold in (
        ([1, 1, 0, 0, 0], 0.55),
        ([1, 1, 1, 1, 0], 0.701),
        ([1, None, 7], 0.6),
        ([], 0.6),
    ):
        assert (
            calibrate_threshold(
                scored, labels_table(spark, enumerate(labels)), default=0.6
            )
            == threshold
        )


def test_rules_reject_low_quality_documents_and_handle_edge_cases(spark):
    texts, true_labels = mixed_quality_corpus(600)
    edge_cases = [*EDGE_CASE_TEXTS, random_text(60_000, 0), random_text(30, 1) * 3]
    docs = [*enumerate([*texts, *edge_cases]), (1, texts[1]), (None, texts[2])]
    docs_df = with_clashing_columns(
        docs_table(spark, docs), "kept", "n_words", "counts", "quality"
    )
    result = apply_quality_rules(
        docs_df,
        labels_table(spark, [*enumerate(true_labels[:300]), (301, None), (None, 0)]),
    )

    expected = Counter((doc_id, *counted_by_hand(text or "")) for doc_id, text in docs)
    assert Counter(rows(result, "doc_id", *REPORTED_COUNTS)) == expected
    kept_by_id = dict(rows(result, "doc_id", "kept"))
    assert (
        np.mean(
            [kept_by_id[doc_id] == true_labels[doc_id] for doc_id in range(300, 600)]
        )
        >= 0.98
    )
    assert [kept_by_id[600 + i] for i in range(len(edge_cases))] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True, False]


def test_classifier_trains_on_bounded_sample_and_scores_edge_cases(spark):
    texts, true_labels = mixed_quality_corpus(600)
    docs = docs_table(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            random_text(60_000, 0),
            (1, texts[1]),
            (None, texts[2]),
        ],
    )
    docs = with_clashing_columns(docs, "score", "quality", "features")
    labels = labels_table(
        spark,
        [*enumerate(true_labels[:400]), (1, 1), (401, None), (None, 0), (9999, 0)],
    )
    classifier = QualityClassifier.train(docs, labels, max_training_rows=300)

    scored = rows(classifier.score(docs), "doc_id", "score")
    scores = dict(scored)
    assert len(scored) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.5) == true_labels[doc_id]
                for doc_id in range(400, 600)
            ]
        )
        >= 0.98
    )
    assert scores[600] == scores[601] and scores[None] == scores[2]
    expected = [(doc_id, "mine") for doc_id, score in scored if score >= 0.5]
    assert rows(classifier.keep_good(docs), "doc_id", "score") == expected


def test_empty_tables(spark):
    empty_docs = docs_table(spark, [])
    empty_labels = labels_table(spark, [])
    single_doc = docs_table(spark, [random_text(30, 0)])
    classifier = QualityClassifier.train(empty_docs, empty_labels)
    assert (
        classifier.score(empty_docs).count()
        == apply_quality_rules(empty_docs, empty_labels).count()
        == 0
    )
    assert rows(classifier.score(single_doc), "score", "predicted") == [(0.5, 1)]
    assert rows(apply_quality_rules(single_doc, empty_labels), "kept") == [(True,)]


def test_rules_agree_with_sample_corpus_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labeled_results = (
        rule_verdicts(spark, folder)
        .filter("NOT base_failed")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    assert (
        np.mean(
            [
                kept == quality
                for kept, quality in rows(labeled_results, "kept", "quality")
            ]
        )
        >= 0.98
    )


def test_predicts_held_out_labels_without_leakage(spark, data_dir, folder):
    source = f"{data_dir}/sf0.01"
    labels = read_table(spark, source, "labels")
    flipped_labels = labels.withColumn(
        "quality", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    flipped_labels.write.parquet(f"{folder}/labels.parquet")
    read_table(spark, source, "documents").repartition(3).write.parquet(
        f"{folder}/documents.parquet"
    )

    scores = rows(quality_scores(spark, source))
    true_labels = dict(rows(labels, "doc_id", "quality"))
    assert [row[2] for row in rows(quality_scores(spark, folder))] == pytest.approx(
        [row[2] for row in scores]
    )
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, is_held_out, *_ in scores
    )
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, is_held_out, _, predicted in scores
        if is_held_out and doc_id in true_labels
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.97
