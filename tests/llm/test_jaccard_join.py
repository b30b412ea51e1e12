import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clicktrail.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from clicktrail.llm.minhash import MinHashRule
from clicktrail.llm.queries import near_duplicates
from clicktrail.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    docs_table,
    jaccard,
    brute_force_components,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import rows


def shingles(text):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_similar_pairs(texts):
    shingle_sets = {
        doc_id: shingle_set
        for doc_id, text in texts.items()
        if (shingle_set := shingles(text))
    }
    pairs = (
        (a, b)
        for a, b in itertools.combinations(sorted(shingle_sets), 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
    )
    return {
        (a, b): similarity
        for a, b in pairs
        if (similarity := jaccard(shingle_sets[a], shingle_sets[b])) >= 0.8
    }


def expected_clusters(texts):
    edges = expected_similar_pairs(texts)
    component_ids = brute_force_components(texts, edges)
    degrees = Counter(itertools.chain(*edges))
    return sorted((doc_id, component_ids[doc_id], degrees[doc_id]) for doc_id in texts)


@pytest.fixture(scope="module")
def texts():
    """Return near-threshold variants, a transitive chain, duplicates, a pair at the threshold, long texts and edge cases."""
    variants = [
        replace_words(random_text(150, 0), seed % 5, seed) for seed in range(90)
    ]
    chain = list(
        itertools.accumulate(
            range(15),
            lambda text, step: replace_words(text, 2, step),
            initial=random_text(100, 1),
        )
    )
    at_threshold = [
        random_text(12, 2),
        random_text(14, 2),
        random_text(14, 2).upper(),
        random_text(14, 2).replace(" ", "\n "),
    ]
    long_texts = [random_text(40_000, 3), replace_words(random_text(40_000, 3), 500, 3)]
    return dict(
        enumerate(
            [
                *variants,
                *chain[::-1],
                *at_threshold,
                *long_texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *variants[:7],
            ]
        )
    )


@pytest.mark.parametrize("cell_docs", [7, 768])
def test_clusters_and_degrees_match_brute_force_regardless_of_partitioning(
    spark, texts, cell_docs
):
    docs = docs_table(spark, [*texts.items(), (3, texts[3]), (None, texts[0])])
    result = cluster_near_duplicates(
        with_clashing_columns(docs, "cell", "copies", "class_id"), cell_docs=cell_docs
    )
    assert rows(result) == expected_clusters(texts)


def test_representative_pairs_and_membership_cover_all_similar_pairs(spark, texts):
    pairs, membership = find_similar_pairs(
        docs_table(spark, texts.items()), cell_docs=20
    )
    representatives = dict(rows(membership, "doc_id", "original"))
    assert all(
        shingles(texts[doc_id]) == shingles(texts[representative_id])
        for doc_id, representative_id in representatives.items()
    )
    expected = expected_similar_pairs(
        {doc_id: texts[doc_id] for doc_id in representatives.values()}
    )
    assert 0.8 in expected.values()
    assert rows(pairs) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    rule = MinHashRule()
    originals = [random_text(184, seed) for seed in range(300)]
    variants = [
        replace_words(text, n_edits, seed)
        for n_edits in (4, 25)
        for seed, text in enumerate(originals)
    ]
    signatures = rule.signatures(rule.shingle_sets(pa.array(originals + variants)))
    similar_pairs, dissimilar_pairs = (
        np.column_stack([np.arange(300), np.arange(300) + offset])
        for offset in (300, 600)
    )
    assert len(rule.prune(signatures, similar_pairs)) == 300
    assert len(rule.prune(signatures, dissimilar_pairs)) == 0


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**24 * (1 - grid) ** 8
    assert MinHashRule().chance_of_link(24, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-3
    )


def test_keeps_one_row_per_cluster(spark):
    text = random_text(200, 0)
    docs = docs_table(
        spark,
        [
            (5, replace_words(text, 1, 0)),
            (2, text),
            (2, text),
            (7, None),
            (8, ""),
            (None, text),
        ],
    )
    docs = with_clashing_columns(docs, "rank", "class_id")
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert rows(deduped, "doc_id", "rank") == [
        (None, "mine"),
        (2, "mine"),
        (7, "mine"),
        (8, "mine"),
    ]


def test_tie_break_for_same_id_and_text_is_order_independent(spark):
    tied_records = [
        (doc_id, random_text(20, doc_id), f"source {i}")
        for doc_id in range(3)
        for i in range(9)
    ]

    def deduplicate(records):
        docs = literal_table(
            spark, records, "doc_id long, text string, source string"
        ).coalesce(1)
        return rows(
            drop_near_duplicates(docs.selectExpr("*", "map('a', 1) AS tags")),
            "doc_id",
            "source",
        )

    deduped = deduplicate(tied_records)
    assert [doc_id for doc_id, _ in deduped] == [0, 1, 2] and deduplicate(
        tied_records[::-1]
    ) == deduped


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(docs_table(spark, [])).count() == 0


def test_sample_corpus_clusters_match_brute_force(spark, data_dir):
    texts = dict(
        rows(
            spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), "doc_id", "text"
        )
    )
    assert rows(near_duplicates(spark, f"{data_dir}/sf0.01")) == expected_clusters(
        texts
    )
