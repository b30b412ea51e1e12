"""Sample documents to match a target distribution, using importance resampling on hashed n-grams.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The corpus and the target
are each modelled as a distribution over hash buckets of word n-grams. A document's weight is its log-likelihood ratio
under the two. Taking the top weights after adding Gumbel noise gives a weighted sample without replacement.

Texts are scanned once and never shuffled. Logarithms are stored in fixed point (thousandths), so sums are independent
of order. The noise is derived from the ids, so task retries and reruns sample the same documents.
"""

import functools
import itertools
import operator
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.texts import as_lists, as_structs, sizes_to_offsets, map_texts
from clicktrail.operators.ranking import rank_within
from clicktrail.sources.scratch import materialize, release, materialize_and_release

# Fixed-point scale factor for weights and scores, which are natural logarithms.
LOG_SCALE = 1000

# Translation table for UTF-8 bytes: lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Feature extractor that hashes n-grams of 1 to ``max_words`` words into ``n_buckets`` buckets using CRC-32."""

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or self.n_buckets < 1:
            raise ValueError(
                f"n-grams need at least one word and one bucket, unlike {self}"
            )

    @functools.cached_property
    def _patterns(self) -> list[regex.Pattern]:
        return [
            regex.compile(b"(?<![^ ])[^ ]++" + b" [^ ]++" * n_extra + b"(?![^ ])")
            for n_extra in range(self.max_words)
        ]

    def spans(self, text: bytes) -> Iterator[regex.Match]:
        """Find the n-grams in single-space-separated text. Matches overlap but align with word boundaries."""
        return itertools.chain.from_iterable(
            pattern.finditer(text, overlapped=True) for pattern in self._patterns
        )

    def histograms(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Compute ``n_words``, ``n_features``, and the ``buckets`` with their ``counts`` for each row's ``text``."""
        schema = "struct<n_words long, n_features long, buckets array<int>, counts array<int>>"
        histogram = map_texts(df.sparkSession, self._count, schema)
        return df.select(*passthrough_cols, histogram.alias("histogram")).select(
            *passthrough_cols, "histogram.*"
        )

    def _count(self, texts: pa.Array) -> pa.StructArray:
        n_words, hashes = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
            features = map(operator.itemgetter(0), self.spans(b" ".join(words)))
            n_words.append(len(words))
            hashes.append(np.fromiter(map(zlib.crc32, features), np.int64))
        n_features = np.array([len(text_hashes) for text_hashes in hashes], np.int64)
        row_indices = np.repeat(np.arange(len(texts)), n_features)
        row_bucket_keys = (
            row_indices * self.n_buckets + np.concatenate(hashes) % self.n_buckets
        )
        row_bucket_keys, counts = np.unique(row_bucket_keys, return_counts=True)
        buckets_per_row = np.bincount(
            row_bucket_keys // self.n_buckets, minlength=len(texts)
        )
        return as_structs(
            n_words=np.array(n_words, np.int64),
            n_features=n_features,
            buckets=as_lists(
                (row_bucket_keys % self.n_buckets).astype(np.int32), buckets_per_row
            ),
            counts=as_lists(counts.astype(np.int32), buckets_per_row),
        )


def _bucket_totals(histograms_df: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the features in each bucket. At most ``n_buckets`` rows are shuffled per task or sent to the driver."""
    exploded_df = histograms_df.select(F.inline(F.arrays_zip("buckets", "counts")))
    buckets, counts = exploded_df.groupBy("buckets").sum("counts").toArrow().columns
    totals = np.zeros(n_buckets)
    totals[buckets.to_numpy()] = counts.to_numpy()
    return totals


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled log ratio of target to corpus probability, with add-one smoothing."""
    ratios = (
        (target_counts + 1)
        * (corpus_counts.sum() + len(corpus_counts))
        / ((corpus_counts + 1) * (target_counts.sum() + len(target_counts)))
    )
    return np.floor(LOG_SCALE * np.log(ratios)).astype(np.int64)


def _importance_weight(log_ratios: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def compute_weights(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        prefix_sums = sizes_to_offsets(
            log_ratios[buckets.flatten().to_numpy()] * counts.flatten().to_numpy()
        )
        return pa.array(
            np.diff(
                prefix_sums[sizes_to_offsets(pc.list_value_length(buckets).to_numpy())]
            )
        )

    return compute_weights("buckets", "counts")


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-LOG_SCALE * F.log(-F.log(uniform)))


def rank_by_importance(
    docs: DataFrame,
    target_df: DataFrame,
    ngrams: HashedNgrams = HashedNgrams(),
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, noisy ``score`` and, if sampled, 1-based ``rank``.

    Samples ``percent`` percent (rounded down) of the rows with at least ``min_words`` words. Rows are ranked by
    descending score, and ties go to the lowest id. ``target_df`` only needs a ``text`` column; if it contains no text,
    the target distribution is uniform.

    Null or empty texts have no features and a weight of 0, and long texts are not truncated. Duplicate rows are counted
    separately and can each be sampled, with consecutive ranks. Rows with a null id contribute to the corpus
    distribution but are never sampled. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"cannot draw {percent} percent of the documents")
    histograms_df = materialize(ngrams.histograms(docs, "doc_id"))
    log_ratios = bucket_log_ratios(
        *(
            _bucket_totals(df, ngrams.n_buckets)
            for df in (histograms_df, ngrams.histograms(target_df))
        )
    )
    is_eligible = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    weighted_df = histograms_df.select(
        "doc_id",
        "n_features",
        _importance_weight(log_ratios).alias("weight"),
        is_eligible.alias("eligible"),
    )
    scored_df = materialize_and_release(
        weighted_df.withColumn("score", F.col("weight") + _gumbel_noise(seed)),
        histograms_df,
    )

    sample_size = scored_df.filter("eligible").count() * percent // 100
    ranked_df = rank_within(
        scored_df, [], [F.desc("eligible"), F.desc("score"), "doc_id", "n_features"]
    )
    release(scored_df)
    rank = F.when(F.col("rank") <= sample_size, F.col("rank"))
    return ranked_df.select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank")
    )


def select_sampled_documents(docs: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ids with a non-null rank in the output of ``rank_by_importance``, keeping all columns."""
    return docs.join(
        ranked_df.filter(F.col("rank").isNotNull()).select("doc_id"),
        "doc_id",
        "left_semi",
    )
