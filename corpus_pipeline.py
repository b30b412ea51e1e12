"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.decontamination import drop_contaminated
from clicktrail.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from clicktrail.llm.line_dedup import dedup_lines, restore_original_texts
from clicktrail.llm.packing import pack_documents
from clicktrail.llm.queries import TOKENIZER, train_quality_classifier
from clicktrail.llm.rows import join_decisions
from clicktrail.llm.tokenizing import resolve_tokenizer_path
from clicktrail.sources.scratch import materialize, materialize_and_release
from clicktrail.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels, and drop the documents that it rejects.

    Each row is scored on its full text, with null treated as empty, so duplicate rows are kept or dropped together.
    Rows scoring exactly 0.5 are kept. All columns are preserved, and empty input yields empty output.
    """
    return train_quality_classifier(spark, docs, sf_dir).keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first by id and line number, and drop documents that lose all lines.

    There is no minimum line length. Rows with null or blank text or a null id are unchanged, and duplicate rows keep
    the same lines. ``n_chars`` is recomputed, all other columns are preserved, and empty input yields empty output.
    """
    return dedup_lines(docs, drop_emptied=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Line deduplication reduces a near duplicate to fragments that no longer match the original. Whole documents are
    therefore compared twice: on their original text from the ``documents`` table, then on their current text.

    Rows with no words or a null id are always kept. Among rows with the same id, one is kept. All columns are
    preserved, and empty input yields empty output.
    """
    original_docs = materialize(
        restore_original_texts(docs, read_table(spark, sf_dir, "documents"))
    )
    duplicate_ids = materialize_and_release(
        cluster_near_duplicates(original_docs)
        .filter("doc_id != class_id")
        .select("doc_id"),
        original_docs,
    )
    return drop_near_duplicates(
        materialize_and_release(
            join_decisions(docs, duplicate_ids, "left_anti").select("row.*"),
            duplicate_ids,
        )
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage anywhere in their text.

    Rows with null or empty text or a null id are kept, and rows with the same id are kept or dropped together. All
    columns are preserved. Empty input yields empty output, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of the remaining documents, with its token ``ids``, to a sequence of at most 2,048 tokens.

    ``assemble_sequences`` turns the result into one row per sequence. Null or empty text yields only the EOS token, and
    long text is split into chunks. Every row is packed, and chunks of equal length are ordered by id. Other columns
    are dropped, and empty input yields empty output.
    """
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER), with_ids=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir), docs)
    return docs
