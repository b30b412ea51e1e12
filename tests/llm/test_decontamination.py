"""All benchmark items in this module, and their deliberately corrupted copies, are synthetic test data."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from clicktrail.llm import qgram_search
from clicktrail.llm.decontamination import drop_contaminated, find_contamination
from clicktrail.llm.qgram_anchors import WINDOW_BLOCKS, WINDOW_EDITS
from clicktrail.llm.qgram_search import MatchRule, PassageIndex, normal_form
from clicktrail.llm.queries import contaminated_documents
from clicktrail.sources.tables import literal_table, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    docs_table,
    random_text,
    with_clashing_columns,
)
from tests.support import rows


def benchmark_table(spark, items):
    return literal_table(spark, items, "item_id long, text string")


def apply_random_edits(text, n_edits, rng, alphabet="xyz"):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        char = rng.choice(alphabet)
        text = text[:pos] + rng.choice([char, "", char + text[pos]]) + text[pos + 1 :]
    return text


def distance_to_best_substring(passage, text):
    chars = np.array(list(text), "U1")
    columns = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.concatenate(
            [costs[:1] + 1, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)]
        )
        costs = np.minimum.accumulate(costs - columns) + columns
    return costs.min()


@pytest.mark.parametrize(
    "rule, alphabet",
    [
        (MatchRule(), "abcdefgh"),
        (MatchRule(), "ab"),
        (MatchRule(40, min_chars=6, error_rate=0.25, q=3), "abcd"),
    ],
)
def test_qgram_search_matches_full_alignment(rule, alphabet, monkeypatch):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", 500)
    rng = random.Random(0)

    def random_string(min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    passages = [random_string(rule.min_chars, rule.passage_chars) for _ in range(8)]
    texts = [
        random_string(0, 30)
        + apply_random_edits(passage, n, rng, alphabet)
        + random_string(0, 1)
        for passage in passages
        for n in range(14)
    ]
    for passage in passages:
        max_edits = int(rule.budget(len(passage)))
        texts += [
            passage[max_edits:],
            passage[max_edits + 1 :],
            passage[: len(passage) - max_edits],
        ]
        texts.append(passage[:2] + "z" * max_edits + passage[2:])

    actual = PassageIndex(passages, rule).search(pa.array(texts)).to_pylist()
    for text, matches in zip(texts, actual):
        distances = enumerate(
            distance_to_best_substring(passage, text) for passage in passages
        )
        expected = {
            passage_id: edits
            for passage_id, edits in distances
            if edits <= rule.budget(len(passages[passage_id]))
        }
        assert {match["passage"]: match["edits"] for match in matches} == expected
        assert all(0 < match["end"] <= len(text) for match in matches)


def brute_force_match_starts(item, text, rule):
    """Map each matching passage's start offset to its minimum edit distance, by aligning every start and end."""
    chars = np.array(list(text), "U1")
    columns = np.arange(len(text) + 1)
    edits_by_start = {}
    for start in range(len(item)):
        costs = np.zeros(len(text) + 1, int)
        for length, char in enumerate(
            item[start : start + 2 * rule.passage_chars - 1], start=1
        ):
            costs = np.concatenate(
                [costs[:1] + 1, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)]
            )
            costs = np.minimum.accumulate(costs - columns) + columns
            if costs.min() > rule.error_rate * len(item):
                break
            n_words = f" {item} "[start : start + length + 2].count(" ") - 1
            is_passage = n_words >= rule.passage_words or length >= min(
                rule.passage_chars, len(item)
            )
            if (
                is_passage
                and length >= rule.min_chars
                and costs.min() <= rule.budget(length)
            ):
                edits_by_start[start] = costs.min()
                break
    return edits_by_start


@pytest.mark.parametrize(
    "rule",
    [MatchRule(), MatchRule(40, min_chars=6, error_rate=0.25, q=3, passage_words=5)],
)
def test_edited_excerpt_start_offsets_match_full_alignment(rule, monkeypatch):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", 500)
    rng = random.Random(0)
    item = random_text(40, 0)
    texts = []
    for seed in range(30):
        start = rng.randrange(len(item) - 70)
        excerpt = apply_random_edits(
            item[start : start + rng.randint(60, 200)], rng.randrange(18), rng
        )
        texts.append(normal_form(f"{random_text(seed % 3, seed + 1)} {excerpt}"))

    actual = (
        PassageIndex([item, random_text(40, "other")], rule)
        .search(pa.array(texts))
        .to_pylist()
    )
    assert any(actual)
    for text, runs in zip(texts, actual):
        expected = brute_force_match_starts(item, text, rule)
        start_ranges = [
            range(run["passage"], run["passage"] + run["n_found"]) for run in runs
        ]
        assert [start for run in start_ranges for start in run] == list(expected)
        assert [run["edits"] for run in runs] == [
            min(map(expected.get, run)) for run in start_ranges
        ]
        assert all(0 < run["end"] <= len(text) for run in runs)


@pytest.mark.parametrize("n_blocks", range(WINDOW_BLOCKS, 11))
def test_anchor_window_exists_for_every_edit_distribution(n_blocks):
    n_edits = min(n_blocks, n_blocks // WINDOW_BLOCKS * (WINDOW_EDITS + 1)) - 1
    edited_blocks = np.array(
        list(itertools.combinations_with_replacement(range(n_blocks), n_edits))
    )
    edits_per_block = (edited_blocks[:, :, None] == np.arange(n_blocks)).sum(axis=1)
    windows = np.lib.stride_tricks.sliding_window_view(
        edits_per_block, WINDOW_BLOCKS, axis=1
    )
    assert (
        ((windows.min(axis=2) == 0) & (windows.sum(axis=2) <= WINDOW_EDITS))
        .any(axis=1)
        .all()
    )


def unanchored_index(items, rule, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(
            qgram_search,
            "always_anchored",
            lambda budgets, q: np.zeros(len(budgets), bool),
        )
        return PassageIndex(items, rule)


@pytest.mark.parametrize(
    "rule",
    [MatchRule(50), MatchRule(60), MatchRule(30), MatchRule(80, error_rate=0.04, q=12)],
)
def test_anchoring_preserves_matches_at_edit_budget(rule, monkeypatch):
    rng, texts = random.Random(0), []
    items = [
        "".join(rng.choices("abcdefghijklmnoé漢", k=rule.passage_chars + extra))
        for extra in range(14)
    ]
    for item in items * 40:
        start = rng.randint(0, len(item) - rule.passage_chars)
        excerpt = list(item[start : start + rule.passage_chars])
        step = rng.randint(1, 9)
        edit_templates = rng.choice([["z"], [""], ["z{}"], ["z", "", "z{}"]])
        for pos in range(rng.randrange(14), len(excerpt), step)[
            : int(rule.budget(len(excerpt)))
        ]:
            excerpt[pos] = rng.choice(edit_templates).format(excerpt[pos])
        texts.append("".join(excerpt))

    actual = PassageIndex(items, rule).search(pa.array(texts)).to_pylist()
    assert (
        all(actual)
        and actual
        == unanchored_index(items, rule, monkeypatch)
        .search(pa.array(texts))
        .to_pylist()
    )


def test_anchoring_prunes_most_hits_on_large_benchmark(monkeypatch):
    items = [random_text(40, seed) for seed in range(2000)]
    hit_counts = []
    original_dense_hits = PassageIndex._dense_hits
    texts = pa.array([f"{random_text(50_000, 'other')} {items[7]}"])

    def dense_hits_spy(index, positions, offsets):
        hit_counts[-1] += len(positions)
        return original_dense_hits(index, positions, offsets)

    monkeypatch.setattr(PassageIndex, "_dense_hits", dense_hits_spy)
    for index in (
        PassageIndex(items, MatchRule()),
        unanchored_index(items, MatchRule(), monkeypatch),
    ):
        hit_counts.append(0)
        assert [match["item"] for match in index.search(texts).to_pylist()[0]] == [7]
    assert 20 * hit_counts[0] < hit_counts[1]


def test_finds_excerpts_at_every_offset(spark):
    item = random_text(60, 0)
    words = item.split()
    windows = [item[start : start + 100] for start in range(len(item) - 99)]
    excerpts = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    # With 10 edits in the middle, only the full 100-character window is within the allowed error rate.
    excerpts += [
        *windows,
        *(window[:45] + "x" * 10 + window[55:] for window in windows),
    ]
    docs = docs_table(
        spark,
        [f"{random_text(9, 1)} {excerpt} {random_text(9, 2)}" for excerpt in excerpts],
    )
    result = find_contamination(
        docs, benchmark_table(spark, [(1, item), (2, random_text(60, 3))])
    )
    assert rows(result, "doc_id", "item_id") == [
        (doc_id, 1) for doc_id in range(len(excerpts))
    ]


@pytest.mark.parametrize("block_passages", [9, 20_000])
def test_finds_exact_fuzzy_and_partial_matches(spark, block_passages):
    item = random_text(60, 0)
    other_item = random_text(60, 1)
    short_item = random_text(7, 2)
    items = [(1, item), (1, item), (2, other_item), (3, short_item), (4, "yes")]
    items += [(5, None), (6, ""), (None, short_item), (7, "\0" * 99)]
    texts = [
        f"Intro:  {item}",
        item.upper().replace(" ", ",\n"),
        f"{random_text(50_000, 3)} {apply_random_edits(other_item, 12, random.Random(0))} {random_text(9, 4)}",
        other_item[:170],
        f"{short_item}. yes",
        f"yes {item[:60]} {random_text(40, 5)} {item[-60:]}",
        *EDGE_CASE_TEXTS,
    ]
    docs = docs_table(spark, [*texts, (0, texts[0]), (None, item)])
    docs = with_clashing_columns(docs, "passage", "item_id", "edits")
    result = find_contamination(
        docs, benchmark_table(spark, items), block_passages=block_passages
    )

    assert rows(result, "doc_id", "item_id") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, None),
        (4, 3),
        (4, 4),
        (5, 4),
    ]
    metrics_by_doc = {
        doc_id: metrics
        for doc_id, *metrics in rows(result, "doc_id", "coverage", "edits", "match_end")
    }
    assert metrics_by_doc[0] == [1.0, 0, len(texts[0])] and metrics_by_doc[1][:2] == [
        1.0,
        0,
    ]
    assert metrics_by_doc[2][1] > 0 and 0 < metrics_by_doc[3][0] < 1


def test_whole_item_search_matches_full_alignment_for_short_items(spark):
    rng, rule = random.Random(0), MatchRule()
    items = [
        "Who wrote Moonharbor?",
        "哪一条河流经这座虚构的城市并且流入了大海",
        "z",
        random_text(14, "long")[:50],
    ]
    items += [random_text(12, length)[:length].strip() for length in range(2, 26)]
    texts = [
        f"{random_text(n, 1)} {apply_random_edits(item, min(n, len(item) - 1), rng)}"
        for item in items
        for n in range(4)
    ]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(normal_form, items))
        if (edits := distance_to_best_substring(item, normal_form(f"0 {text} 0")))
        <= max(rule.budget(len(item)), 0)
    ]
    docs = docs_table(spark, [f"0 {text} 0" for text in texts])
    result = find_contamination(docs, benchmark_table(spark, enumerate(items)))
    assert rows(result, "doc_id", "item_id", "edits") == expected
    assert {item_id for _, item_id, _ in expected} == set(range(len(items)))


def test_drop_contaminated_preserves_other_rows_and_columns(spark):
    item = random_text(40, 0)
    docs = with_clashing_columns(
        docs_table(spark, [item, "clean", None, (1, "clean"), (None, "no id")]),
        "coverage",
    )
    clean_docs = drop_contaminated(docs, benchmark_table(spark, [(1, item)]))
    assert rows(clean_docs) == rows(docs.filter("doc_id IS DISTINCT FROM 0"))
    assert rows(drop_contaminated(docs, benchmark_table(spark, []))) == rows(docs)
    assert (
        drop_contaminated(
            docs_table(spark, []), benchmark_table(spark, [(1, item)])
        ).count()
        == 0
    )


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    sample_dir = f"{data_dir}/sf0.01"
    docs, items = (
        [
            (row_id, normal_form(text))
            for row_id, text in rows(
                read_table(spark, sample_dir, table_name), id_column, "text"
            )
        ]
        for table_name, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert (
        expected
        and rows(contaminated_documents(spark, sample_dir), "doc_id", "item_id")
        == expected
    )
