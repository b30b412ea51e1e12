"""Predefined corpus queries that take ``(spark, folder)`` and read ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.decontamination import find_contamination
from clicktrail.llm.jaccard_join import cluster_near_duplicates
from clicktrail.llm.line_dedup import dedup_lines
from clicktrail.llm.near_dedup import near_copy_components
from clicktrail.llm.packing import pack_documents
from clicktrail.llm.quality_classifier import QualityClassifier
from clicktrail.llm.quality_rules import apply_quality_rules
from clicktrail.llm.resampling import HashedNgrams, rank_by_importance
from clicktrail.llm.rows import text_or_empty
from clicktrail.llm.sharding import record_size, write_shards
from clicktrail.llm.signature_index import NearCopyRule
from clicktrail.llm.tokenizing import resolve_tokenizer_path
from clicktrail.sources.scratch import scratch_path
from clicktrail.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
N_SHARDS = 8
SAMPLING_SEED = 2024


def held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of all ids reserved for evaluating the classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, folder: str
) -> QualityClassifier:
    """Train a quality classifier on ``docs``, excluding the held-out labels."""
    return QualityClassifier.train(
        docs, read_table(spark, folder, "labels").filter(~held_out())
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all document chunks into training sequences of at most 2,048 tokens."""
    return pack_documents(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(TOKENIZER)
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after line deduplication, which keeps the first of each group of similar lines."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", record_size().alias("size_before")
    )
    deduped_df = dedup_lines(docs)
    return deduped_df.select(
        "doc_id", "text", (F.col("size_before") - record_size()).alias("bytes_removed")
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every document with the base rules and the isolation forest."""
    return apply_quality_rules(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier trained on two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    scored_df = train_quality_classifier(spark, docs, folder).score(docs)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the shuffled documents to eight shards balanced by row count, and return a manifest of their contents."""
    written_df = write_shards(
        read_table(spark, folder, "documents"), scratch_path(spark, "shards"), N_SHARDS
    )
    return written_df.select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document that contains a benchmark passage, along with the matching benchmark item."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight every document by its unigram similarity to the benchmark, and draw a 10% weighted sample."""
    docs, target_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return rank_by_importance(
        docs, target_df, HashedNgrams(max_words=1), seed=SAMPLING_SEED
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates into connected components using 4-word shingles, and mark the first of each as kept."""
    return near_copy_components(
        read_table(spark, folder, "documents"), NearCopyRule(shingle_words=4)
    )
