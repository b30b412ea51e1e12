"""Check that the inverted-index join finds the same connected components as an all-pairs shingle set comparison."""

import itertools
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import near_dedup
from clicktrail.llm.near_dedup import drop_near_copies, near_copy_components
from clicktrail.llm.queries import near_copies
from clicktrail.llm.queries_sql import NEAR_COPIES
from clicktrail.llm.signature_index import NearCopyRule, PostingLists
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    docs_table,
    brute_force_components,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, physical_plan, rows, find_slow_operators

RULE = NearCopyRule(shingle_words=4)


def shingles(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return (
        {tuple(words[start : start + 4]) for start in range(max(len(words) - 3, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = itertools.combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = brute_force_components(range(len(shingle_sets)), edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in range(len(shingle_sets))
    ]


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def near_duplicate_corpus():
    """Build groups with pairs above and below the threshold, a transitive chain, texts sharing a passage, and singletons."""
    texts = [
        replace_words(random_text(120, group), n % 6, f"{group} {n}")
        for group in range(4)
        for n in range(25)
    ]
    texts += [numbered_words(9 * step, 9 * step + 100) for step in range(25)]
    texts += [
        f"{random_text(100, 'passage')} {random_text(8 + n % 25, f'own {n}')}"
        for n in range(50)
    ]
    texts += [random_text(10 + n, f"loner {n}") for n in range(30)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("cell_sets", [256, 4])
def test_components_match_brute_force(spark, written_plans, cell_sets):
    texts = near_duplicate_corpus()
    result = near_copy_components(docs_table(spark, texts), RULE, cell_sets)
    assert rows(result) == brute_force_near_dedup(texts)
    assert find_slow_operators([*written_plans, physical_plan(result)]) == []


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(spark):
    long_text = random_text(30_000, "long")
    at_threshold = [numbered_words(0, 103), numbered_words(0, 83)]
    below_threshold = [numbered_words(200, 303), numbered_words(200, 282)]
    short_texts = [
        "One two",
        "one\tTWO\n",
        "one two three",
        "É a",
        "é a",
        "a a a a",
        "a a a a a a",
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        replace_words(long_text, 700, 1),
        replace_words(long_text, 999, 2),
    ]
    expected = brute_force_near_dedup(texts)
    assert [is_kept for *_, is_kept in expected[:4] + expected[-3:]] == [
        True,
        False,
        True,
        True,
        True,
        False,
        True,
    ]
    assert rows(near_copy_components(docs_table(spark, texts), RULE)) == expected


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = random_text(100, 0)
    other_text = random_text(100, 1)
    docs = docs_table(
        spark,
        [
            (-5, text),
            (-5, text),
            (3, replace_words(text, 1, 0)),
            (3, other_text),
            (None, text),
            (9, other_text),
        ],
    )
    docs = with_clashing_columns(
        docs, "text_hash", "sketch", "set_id", "kept", "component_id"
    )
    expected = [
        (None, None, True),
        (-5, -5, True),
        (-5, -5, True),
        (3, -5, False),
        (3, 3, True),
        (9, 3, False),
    ]
    assert (
        rows(near_copy_components(docs, RULE), "doc_id", "component_id", "kept")
        == expected
    )
    deduped = drop_near_copies(docs, RULE)
    assert deduped.columns == docs.columns
    assert rows(deduped, "doc_id", "text") == [
        (None, text),
        (-5, text),
        (-5, text),
        (3, other_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_copy_components(docs_table(spark, [])).count() == 0


def test_join_scales_linearly_with_large_clusters_and_shared_passage(
    spark, monkeypatch
):
    """The two clusters are similar but below the threshold, as are most of the texts that share the passage."""
    visit_counts = []
    original_join_tiles = near_dedup._join_tiles

    def join_tiles_spy(visits, *args):
        visit_counts.append(visits.count())
        return original_join_tiles(visits, *args)

    monkeypatch.setattr(near_dedup, "_join_tiles", join_tiles_spy)
    texts = [
        replace_words(numbered_words(start, start + 150), 1, f"{start} {n}")
        for start in (0, 25)
        for n in range(1000)
    ]
    suffix_lengths = [9, *[16] * 499, *[17] * 500]
    texts += [
        f"{numbered_words(-103, 0)} {numbered_words(100 * n, 100 * n + length)}"
        for n, length in enumerate(suffix_lengths, start=10)
    ]
    result = near_copy_components(docs_table(spark, texts), RULE, cell_sets=50)
    component_sizes = rows(result.groupBy("component_id").agg(F.count("*")))
    assert component_sizes == [
        (0, 1000),
        (1000, 1000),
        (2000, 500),
        *((doc_id, 1) for doc_id in range(2500, 3000)),
    ]
    assert sum(visit_counts) < 2.2 * len(texts)


@pytest.mark.parametrize("min_matches", [1, 20, 27, 48])
def test_prefix_and_skip_merging_match_direct_signature_comparison(min_matches):
    rng = np.random.default_rng(0)
    signatures = rng.integers(2, size=(120, 48))[
        rng.integers(120, size=200)
    ] + 2 * np.arange(48)
    posting_lists = PostingLists(signatures)
    for row in range(1, 200):
        candidate_mask = rng.random(row) < 0.8
        has_min_matches = (signatures[:row] == signatures[row]).sum(
            axis=1
        ) >= min_matches
        assert (
            posting_lists.colliding(row, candidate_mask, min_matches).tolist()
            == np.flatnonzero(has_min_matches & candidate_mask).tolist()
        )


@pytest.mark.parametrize("size, n_pairs", [(5, 2000), (100, 1000), (5000, 100)])
def test_collisions_at_threshold_follow_binomial_distribution(size, n_pairs):
    starts = range(0, 10_000 * n_pairs, 10_000)
    texts = pa.array(
        [
            numbered_words(start, start + 3 + n)
            for start in starts
            for n in (size, size * 4 // 5)
        ]
    )
    signatures = np.array(
        [RULE.tokens(shingles) for shingles in RULE.shingle_sets(texts)]
    )
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.min() >= RULE.min_matches
    assert match_counts.mean() == pytest.approx(128 * 0.8, abs=1.5)
    assert match_counts.std() == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.2)


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        near_copies(spark, f"{data_dir}/sf0.01"), NEAR_COPIES, f"{data_dir}/sf0.01"
    )
