from collections import defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clicktrail.llm.queries import TOKENIZER
from clicktrail.llm.tokenizing import resolve_tokenizer_path
from clicktrail.sources.scratch import materialize
from clicktrail.sources.tables import literal_table, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    docs_table,
    labels_table,
    mixed_quality_corpus,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import rows


def write_inputs(spark, folder, docs, labels, benchmark_items):
    docs = docs_table(spark, docs).selectExpr(
        "*", "string(NULL) AS lang", "'web' AS source", "bigint(0) AS n_chars"
    )
    with_clashing_columns(docs, "score", "kept", "class_id").write.parquet(
        f"{folder}/documents.parquet"
    )
    labels_table(spark, labels).write.parquet(f"{folder}/labels.parquet")
    literal_table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_removes_expected_documents_and_keeps_clean_ones(spark, folder):
    texts, true_labels = mixed_quality_corpus(400)
    benchmark_text = random_text(45, "item")
    footer = random_text(15, "footer")
    lines = [random_text(30, f"line {i}") for i in range(8)]
    # Synthetic cases. One near-duplicate has different line breaks; the other differs only in its last line.
    injected_docs = [
        (1000, texts[151]),
        (1001, f"{random_text(80, 'a')}\n{footer}"),
        (1002, f"{random_text(80, 'b')}\n{footer}"),
        (
            1003,
            "\n".join(
                " ".join(replace_words(texts[171], 1, 0).split()[start : start + 70])
                for start in (0, 70, 140)
            ),
        ),
        (1004, f"{random_text(60, 'c')} {benchmark_text} {random_text(30, 'd')}"),
        (1005, "\n".join([*lines, random_text(12, "one ending")])),
        (1006, "\n".join([*lines, random_text(12, "another ending")])),
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=2000),
        (2100, random_text(30_000, "long")),
        (1, texts[1]),
        (None, random_text(90, "e")),
    ]
    write_inputs(
        spark,
        folder,
        [*texts, *injected_docs, *edge_cases],
        enumerate(true_labels),
        [(1, benchmark_text)],
    )

    docs = read_table(spark, folder, "documents")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = materialize(stage(spark, docs, folder))
        assert stage_output.dtypes == docs.dtypes
        removed_ids.append(
            rows(
                docs.filter("doc_id < 2000").join(stage_output, "doc_id", "left_anti"),
                "doc_id",
            )
        )
        docs = stage_output
    assert removed_ids == [
        [(doc_id,) for doc_id in range(0, 400, 10)],
        [(1000,)],
        [(1003,), (1006,)],
        [(1004,)],
    ]
    assert rows(docs.filter("doc_id = 1002"), "text", "n_chars") == [
        (random_text(80, "b"), len(random_text(80, "b")))
    ]
    assert rows(docs.filter("doc_id < 400"), "doc_id", "text") == [
        row for row in enumerate(texts) if true_labels[row[0]]
    ]

    pieces = corpus_pipeline.run(spark, folder)
    token_ids_by_doc = defaultdict(list)
    assert rows(pieces.filter(F.col("piece") == 0), "doc_id") == rows(docs, "doc_id")
    for doc_id, _, ids in rows(pieces, "doc_id", "piece", "ids"):
        token_ids_by_doc[doc_id] += ids
    encode = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER)).encode
    retained_texts = rows(docs, "doc_id", "text")
    assert token_ids_by_doc == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in retained_texts
    }


def test_near_duplicate_removal_compares_input_texts_not_stored_documents(
    spark, folder
):
    write_inputs(
        spark,
        folder,
        [random_text(50, "same")] * 2 + [random_text(50, 2), random_text(50, 3)],
        [],
        [],
    )
    docs = docs_table(
        spark,
        [
            random_text(60, 0),
            random_text(60, 1),
            random_text(60, "twin"),
            random_text(60, "twin"),
            random_text(60, 4),
        ],
    )
    assert rows(
        corpus_pipeline.remove_near_duplicates(spark, docs, folder), "doc_id"
    ) == [(0,), (1,), (2,), (4,)]


def test_empty_inputs_produce_empty_output(spark, folder):
    write_inputs(spark, folder, [], [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
