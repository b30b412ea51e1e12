"""Test spelling-variant grouping with the permuterm index against a brute-force pairwise comparison."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from clicktrail.llm.spelling import (
    group_variants,
    build_permuterm_index,
    vocabulary,
    extract_words,
)
from clicktrail.sources.tables import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, docs_table, with_clashing_columns
from tests.support import rows


def words_table(spark, counts):
    return literal_table(spark, counts, "word string, n long")


def one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        left != right
        and shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def brute_force_corrections(counts):
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbors[word]
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbor.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def test_dense_vocabulary_grouping_matches_brute_force(spark):
    """A small alphabet yields many doubled letters, neighbors and ties. Its last two letters sort differently in UTF-16."""
    rng = random.Random(0)
    spellings = [
        "".join(letters)
        for size in range(7)
        for letters in itertools.product("aÉ$ﬁ𝒳", repeat=size)
    ]
    sampled_words = spellings[:200] + rng.sample(spellings[200:], 900)
    counts = {
        word: rng.choice([3, 3, 5, 6, 7, 12, 24, 50, 100]) for word in sampled_words
    }
    assert rows(
        group_variants(words_table(spark, counts.items()))
    ) == brute_force_corrections(counts)


def test_corrections_require_double_frequency_and_chains_resolve_to_root(spark):
    chain = {"colour" + "s" * step: 3 * 2**step for step in range(20)}
    counts = {**chain, "grey": 5, "gray": 9, "theatre": 4, "theater": 90}
    result = {
        row[0]: row[1:]
        for row in rows(group_variants(words_table(spark, counts.items())))
    }
    assert result["colour"] == ("colours", "colour" + "s" * 19, 3, 1, 6)
    assert result["grey"] == (None, "grey", 5, 1, None)
    assert result["theatre"] == (None, "theatre", 4, 0, None)


def test_detects_edits_at_every_position_in_long_words(spark):
    rng = random.Random(1)
    counts = {}
    for length in (31, 32, 33, 64, 97):
        word = "".join(rng.choices("abc", k=length))
        counts |= {
            word[:i] + edit + word[i + 1 :]: 3
            for i in range(length)
            for edit in ("", "d")
        }
        counts[word] = 6
    assert rows(
        group_variants(words_table(spark, counts.items()))
    ) == brute_force_corrections(counts)


def test_index_size_is_linear_in_word_length(spark):
    word = "".join(random.Random(2).choices("abcdef", k=50_000))
    words = words_table(
        spark, [(word, 8), (word[:777] + word[778:], 3), (word[:-2] + "xx", 3)]
    )
    [max_prefix_len] = (
        build_permuterm_index(words.withColumn("word_id", F.col("n")))
        .agg(F.max(F.length("prefix")))
        .first()
    )
    assert max_prefix_len < 128
    result = group_variants(words).select("n", "n_near", F.col("root") == word)
    assert rows(result) == [(3, 0, False), (3, 1, True), (8, 1, True)]


def test_extracts_maximal_letter_sequences_and_lowercases_only_ascii(spark):
    texts = [
        "ÉCOLE école, Étude-STUDY four 12345 abc×de Straße naïveté² ĀĀĀĀĀ",
        (None, "study"),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(
        docs_table(spark, [*texts, (0, "Study école")]), "word", "run", "n"
    )
    expected = {
        "École": 1,
        "école": 2,
        "Étude": 1,
        "study": 3,
        "abc×de": 1,
        "straße": 1,
        "naïveté": 1,
        "break": 1,
    }
    assert dict(rows(vocabulary(extract_words(docs), min_count=1))) == expected
    assert rows(vocabulary(extract_words(docs))) == [("study", 3)]


def test_vocabulary_edge_cases(spark):
    edge_cases = [
        ("house", 3),
        ("house", 3),
        ("mouse", 3),
        (None, 50),
        ("louse", None),
        ("douse", 0),
        ("\0ouse", 9),
    ]
    words = with_clashing_columns(
        words_table(spark, edge_cases), "word_id", "form", "root", "text"
    )
    assert rows(group_variants(words)) == [
        ("house", None, "house", 6, 1, None),
        ("mouse", "house", "house", 3, 1, 6),
    ]
    assert group_variants(vocabulary(extract_words(docs_table(spark, [])))).count() == 0
    with pytest.raises(ValueError, match="min_ratio"):
        group_variants(words, min_ratio=1)
