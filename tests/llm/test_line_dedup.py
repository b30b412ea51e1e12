import itertools
import re

import pytest

from clicktrail.llm.line_arrays import ArrowLineSimilarity
from clicktrail.llm.line_dedup import LineSimilarity, dedup_lines
from clicktrail.llm.queries import documents_without_repeated_lines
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
from tests.support import physical_plan, rows

LINE_SIMILARITY = LineSimilarity()
WHITE_SPACE = " \t\r\x0b\x0c"


@pytest.fixture(
    params=[LINE_SIMILARITY, ArrowLineSimilarity()], ids=["built_in", "arrow"]
)
def similarity(request):
    return request.param


def shingles(line):
    return {
        line[start : start + LINE_SIMILARITY.shingle_chars]
        for start in range(max(1, len(line) - LINE_SIMILARITY.shingle_chars + 1))
    }


def line_buckets(spark, similarity, lines):
    band_keys = rows(
        similarity.band_keys(
            literal_table(spark, enumerate(lines), "line_id long, line string")
        )
    )
    return [set(buckets) for _, buckets in band_keys]


def distinct_lines(texts):
    lines = (
        line.strip(WHITE_SPACE) for text in texts for line in (text or "").split("\n")
    )
    return list(dict.fromkeys(filter(None, lines)))


def brute_force_dedup_lines(texts, is_candidate_pair=lambda a, b: True):
    lines = distinct_lines(texts)
    shingle_sets = list(map(shingles, lines))
    pairs = itertools.combinations(range(len(lines)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if is_candidate_pair(a, b)
        and jaccard(shingle_sets[a], shingle_sets[b]) >= LINE_SIMILARITY.threshold
    ]
    unseen_representatives = {
        lines[component_id]
        for component_id in brute_force_components(range(len(lines)), edges).values()
    }

    def should_keep(line):
        content = line.strip(WHITE_SPACE)
        is_first = content in unseen_representatives
        unseen_representatives.discard(content)
        return is_first or not content

    return [
        (doc_id, text and "\n".join(filter(should_keep, text.split("\n"))))
        for doc_id, text in enumerate(texts)
    ]


def test_keeps_only_first_line_per_component(spark, similarity):
    chain = list(
        itertools.accumulate(
            range(12),
            lambda line, step: replace_words(line, 1, step),
            initial=random_text(40, 0),
        )
    )
    banner = "Made-up banner that every page of the test repeats, word for word, below its own text."
    texts = [
        f"{chain[-1]}\n\n{banner}\n{banner}\r\n  \nown line",
        *(
            f"{random_text(12, seed)}\n  {banner}\n{line}\n"
            for seed, line in enumerate(chain, start=50)
        ),
        banner.replace("text.", "text!"),
        random_text(5_000, 1),
        replace_words(random_text(5_000, 1), 40, 1) + "\ntail",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    assert jaccard(shingles(chain[0]), shingles(chain[-1])) < LINE_SIMILARITY.threshold
    docs = with_clashing_columns(docs_table(spark, texts), "kept", "lines", "line")
    deduped = dedup_lines(docs, similarity)
    assert deduped.columns == docs.columns
    assert rows(deduped, "doc_id", "text", "kept") == [
        (*row, "mine") for row in brute_force_dedup_lines(texts)
    ]


def test_finds_all_similar_pairs_in_large_bucket(spark, similarity):
    texts = [
        replace_words(random_text(20, 0), 1 + seed % 3, seed) for seed in range(900)
    ]
    buckets = line_buckets(spark, similarity, distinct_lines(texts))
    expected = brute_force_dedup_lines(texts, lambda a, b: buckets[a] & buckets[b])
    assert 100 < sum(bool(text) for _, text in expected) < 800
    assert rows(dedup_lines(docs_table(spark, texts), similarity)) == expected


def test_lsh_has_high_recall_just_above_threshold(spark, similarity):
    cases = [(18, 1), (40, 2), (100, 5)] * 700
    pairs = [
        (
            random_text(n_words, seed),
            replace_words(random_text(n_words, seed), n_edits, seed),
        )
        for seed, (n_words, n_edits) in enumerate(cases)
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.83]
    buckets = line_buckets(spark, similarity, list(itertools.chain(*pairs)))
    n_candidates = sum(
        bool(left & right) for left, right in zip(buckets[::2], buckets[1::2])
    )
    assert len(pairs) > 500 and n_candidates / len(pairs) >= 0.985


@pytest.mark.parametrize("length", [12, 16, 21, 26, 36, 40])
def test_lsh_has_high_recall_for_short_lines(spark, similarity, length):
    trim_chars = (length - LINE_SIMILARITY.shingle_chars + 1) // 5
    lines = [random_text(20, seed)[:length] for seed in range(3_000)]
    pairs = [
        (line, line[:-trim_chars])
        for line in lines
        if jaccard(shingles(line), shingles(line[:-trim_chars]))
        >= LINE_SIMILARITY.threshold
    ]
    buckets = line_buckets(spark, similarity, list(itertools.chain(*pairs)))
    n_candidates = sum(
        bool(left & right) for left, right in zip(buckets[::2], buckets[1::2])
    )
    assert len(pairs) > 2_500 and n_candidates / len(pairs) >= 0.985


def test_equal_shingle_sets_have_equal_buckets_regardless_of_line_length(
    spark, similarity
):
    lines = [
        " ".join([random_text(4, seed)] * repeats)
        for seed in range(50)
        for repeats in (3, 300)
    ]
    buckets = line_buckets(spark, similarity, lines)
    assert buckets[::2] == buckets[1::2]


def test_drop_emptied_removes_emptied_documents_and_preserves_null_id_rows(spark):
    docs = docs_table(
        spark,
        [(1, "same"), (1, "same"), (2, "same\n"), (3, "\n"), (4, None), (None, "same")],
    )
    deduped = dedup_lines(docs, drop_emptied=True)
    assert rows(deduped) == [
        (None, "same"),
        (1, "same"),
        (1, "same"),
        (3, "\n"),
        (4, None),
    ]


def test_rows_with_same_id_keep_union_of_retained_line_numbers(spark):
    docs = docs_table(spark, [(1, "old"), (2, "new\nold"), (2, "old\nold")])
    assert rows(dedup_lines(docs)) == [(1, "old"), (2, "new"), (2, "old")]


def test_query_counts_removed_bytes(spark, folder):
    texts = [
        f"{random_text(9, 0)}\n{random_text(30, 1)}",
        f"{replace_words(random_text(30, 1), 1, 0)}\né\n{random_text(9, 0)}",
        "é",
        None,
    ]
    docs_table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    deduped = documents_without_repeated_lines(spark, folder)
    original_sizes = [len((text or "").encode()) for text in texts]
    expected = [
        (doc_id, text, original_sizes[doc_id] - len((text or "").encode()))
        for doc_id, text in brute_force_dedup_lines(texts)
    ]
    assert rows(deduped) == expected


def test_empty_input_returns_no_rows(spark, similarity):
    assert dedup_lines(docs_table(spark, []), similarity).count() == 0


def test_band_keys_plan_prefixes_grouping_key_and_skips_lambda_when_all_bins_filled(
    spark,
):
    plan = physical_plan(
        LINE_SIMILARITY.band_keys(
            spark.range(3).selectExpr("id AS line_id", "sha2(string(id), 512) AS line")
        )
    )
    assert re.search(r"HashAggregate\(keys=\[\w+#\w+, line_id#", plan)
    assert re.search(
        rf"WHEN \(n_bins#\w+ = {LINE_SIMILARITY.bands}\) THEN array\(xxhash64", plan
    )


def test_aggregates_are_filtered_by_bin_or_bitmap_word(spark):
    lines = spark.range(3).selectExpr("id AS line_id", "sha2(string(id), 512) AS line")
    assert "FILTER (WHERE (bin#" in physical_plan(LINE_SIMILARITY.band_keys(lines))
    assert "FILTER (WHERE (word#" in physical_plan(LINE_SIMILARITY.outlines(lines))
    [(_, size, *bitmap_words, _)] = rows(
        LINE_SIMILARITY.outlines(
            literal_table(spark, [(0, "short")], "line_id long, line string")
        )
    )
    assert size == sum((word % 2**64).bit_count() for word in bitmap_words) == 1


def test_repeated_shingles_do_not_cause_false_matches(spark):
    texts = [
        random_text(12, 0),
        " ".join([random_text(12, 0)[:20]] * 30),
        random_text(12, 0) + "!",
    ]
    lines = literal_table(spark, enumerate(texts), "line_id long, line string")
    assert rows(
        LINE_SIMILARITY.verify(
            literal_table(spark, [(0, 1), (0, 2)], "a long, b long"), lines
        )
    ) == [(0, 2)]
