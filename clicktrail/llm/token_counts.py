"""Token totals by source, language and tokenizer version, maintained incrementally from change batches.

Each batch is converted to signed deltas that retract a changed document's previous count and add its new one. Writing
the deltas commits the batch. Totals and per-document counts are derived from them, so commits are idempotent and an
interrupted commit is rolled forward later. Texts are never retokenized, and totals are never recomputed from documents.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.errors import InputError
from clicktrail.llm.tokenizing import map_tokens
from clicktrail.sources.batches import BatchLog, KeyedTable
from clicktrail.sources.scratch import materialize, release

GROUP = ("source", "lang", "tokenizer")

_KEY_COLUMNS = ("doc_id", "tokenizer")
_VALUE_COLUMNS = ("n_tokens", "source", "lang")
_COUNT_SCHEMA = (
    "doc_id long, tokenizer string, n_tokens long, source string, lang string"
)
_TOTAL_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """Build upsert records with the token counts of ``docs``, using ``tokenizer_path`` and tagged with ``version``.

    Null or empty texts have zero tokens, and long texts are not truncated. Columns other than ``doc_id``, ``text``,
    ``source`` and ``lang`` are ignored.
    """
    n_tokens = map_tokens(
        docs.sparkSession,
        tokenizer_path,
        lambda ids: pc.list_value_length(ids).cast(pa.int64()),
        "long",
    )
    return docs.select(
        "doc_id",
        F.lit(version).alias("tokenizer"),
        n_tokens.alias("n_tokens"),
        "source",
        "lang",
    )


def build_deletions(docs: DataFrame, version: str) -> DataFrame:
    """Build tombstone records that remove ``docs``, by id, from the totals of a tokenizer version."""
    return docs.select("doc_id", F.lit(version).alias("tokenizer")).selectExpr(
        "*",
        "bigint(NULL) AS n_tokens",
        "string(NULL) AS source",
        "string(NULL) AS lang",
    )


class TokenRollup:
    """Token totals stored under ``path``. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.deltas = BatchLog(spark, f"{path}/deltas", f"{_COUNT_SCHEMA}, sign int")
        self._counts = KeyedTable(
            spark, f"{path}/counts", _COUNT_SCHEMA, _KEY_COLUMNS, sorted_by=_KEY_COLUMNS
        )
        self._totals = BatchLog(spark, f"{path}/totals", _TOTAL_SCHEMA)

    def commit(self, batch_id: int, changes: DataFrame) -> bool:
        """Commit rows from ``count_tokens`` and ``build_deletions`` as one batch, and return whether it was new.

        Batch ids must increase. Changes to the same document within a batch are deduplicated: a deletion takes
        precedence, otherwise the largest count is kept. Deletions of unknown documents and changes with a null id or
        version are ignored. A null source or language forms its own group. Empty batches are committed normally.
        """
        committed_ids = self.deltas.batches()
        if batch_id not in committed_ids and batch_id <= max(committed_ids, default=-1):
            raise InputError(
                f"batch {batch_id} is new, but its number is not above those of {committed_ids[-1:]}"
            )
        self._roll_forward()
        if batch_id in committed_ids:
            return False

        preferred_change = F.max(
            F.struct(F.col("n_tokens").isNull(), *_VALUE_COLUMNS)
        ).alias("winner")
        deduplicated = changes.dropna(subset=list(_KEY_COLUMNS)).groupBy(
            F.col("doc_id").cast("long").alias("doc_id"), "tokenizer"
        )
        deduplicated = materialize(
            deduplicated.agg(preferred_change).select(
                *_KEY_COLUMNS, *(f"winner.{name}" for name in _VALUE_COLUMNS)
            )
        )
        retractions = self._counts.lookup(deduplicated).withColumn("sign", F.lit(-1))
        signed_deltas = retractions.unionByName(
            deduplicated.withColumn("sign", F.lit(1))
        )
        self.deltas.append(
            batch_id, signed_deltas.filter(F.col("n_tokens").isNotNull())
        )
        release(deduplicated)
        self._roll_forward()
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty group, as of the last committed batch."""
        snapshot_ids = self._totals.batches()[-1:]
        pending_deltas = self.deltas.read(
            batch_id
            for batch_id in self.deltas.batches()
            if batch_id > max(snapshot_ids, default=-1)
        )
        adjustments = pending_deltas.select(
            *GROUP, F.col("sign").cast("long"), F.col("sign") * F.col("n_tokens")
        )
        grouped = (
            self._totals.read(snapshot_ids)
            .drop("batch")
            .union(adjustments)
            .groupBy(*GROUP)
        )
        return grouped.agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        ).filter("n_docs > 0")

    def _roll_forward(self) -> None:
        """Apply the last committed batch to the per-document counts and the stored totals."""
        for batch_id in self.deltas.batches()[-1:]:
            new_values = F.max(
                F.when(F.col("sign") > 0, F.struct(*_VALUE_COLUMNS))
            ).alias("now")
            self._counts.upsert(
                batch_id,
                self.deltas.read([batch_id])
                .groupBy(*_KEY_COLUMNS)
                .agg(new_values)
                .select(*_KEY_COLUMNS, "now.*"),
            )
            self._totals.append(batch_id, self.totals())
