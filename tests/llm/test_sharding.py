import pathlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clicktrail.llm import sharding
from clicktrail.llm.queries import shard_manifest
from clicktrail.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    docs_table,
    random_text,
    with_clashing_columns,
)
from tests.support import rows


def assert_balanced_contiguous_shards(sharded, n_shards):
    positions = rows(sharded, "shard", "slot")
    sizes = [
        sum(shard == shard_id for shard, _ in positions) for shard_id in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert positions == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_fisher_yates_matches_reference(spark):
    swap_indices = (
        spark.range(300)
        .select(F.pmod(F.xxhash64(F.lit(9), F.col("id").cast("int")), F.col("id") + 1))
        .collect()
    )
    expected = list(range(300))
    for i, (j,) in enumerate(swap_indices):
        expected[i], expected[j] = expected[j], expected[i]
    assert (
        spark.range(1).select(fisher_yates(F.lit(300), F.lit(9))).first()[0] == expected
    )


def test_global_order_matches_reference_bucketed_shuffle(spark):
    docs = docs_table(spark, map(str, range(100)))
    n_buckets = 4
    seed = 5
    keyed_ids = rows(docs.select(F.xxhash64(F.lit(seed), "doc_id", "text"), "doc_id"))
    steps = spark.range(100 * n_buckets).selectExpr(
        "id div 100 AS bucket", "int(id % 100) AS step"
    )
    step_hashes = {
        row[:2]: row[2]
        for row in rows(steps.select("*", F.xxhash64(F.lit(seed), "bucket", "step")))
    }
    expected = []
    for bucket in range(n_buckets):
        doc_ids = [doc_id for key, doc_id in keyed_ids if key % n_buckets == bucket]
        for i in range(len(doc_ids)):
            j = step_hashes[bucket, i] % (i + 1)
            doc_ids[i], doc_ids[j] = doc_ids[j], doc_ids[i]
        expected += doc_ids
    sharded = shuffle_into_shards(docs, 3, seed, bucket_rows=100 // n_buckets)
    assert [
        doc_id for *_, doc_id in rows(sharded, "shard", "slot", "doc_id")
    ] == expected


def test_permutations_are_uniformly_distributed(spark):
    counts = [
        n
        for _, n in spark.range(24_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")))
        .count()
        .collect()
    ]
    assert len(counts) == 24 and 880 < min(counts) and max(counts) < 1120


def test_order_depends_on_seed_not_partitioning(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BUCKETS_PER_RANGE", 3)
    docs = docs_table(spark, ["same text"] * 1003)
    sharded = shuffle_into_shards(docs, 8, bucket_rows=100)
    assert_balanced_contiguous_shards(sharded, 8)
    assert rows(sharded) == rows(
        shuffle_into_shards(docs.repartition(5), 8, bucket_rows=100)
    )
    assert rows(sharded) != rows(shuffle_into_shards(docs, 8, seed=1, bucket_rows=100))
    order = [doc_id for *_, doc_id in rows(sharded, "shard", "slot", "doc_id")]
    assert abs(np.corrcoef(order, range(1003))[0, 1]) < 0.1


def test_duplicates_spread_across_shards_independently_of_input_order(spark):
    def build_shards(ids):
        docs = ids.selectExpr(
            "if(id < 400, 0, id) AS doc_id", "'same text' AS text", "id % 5 AS source"
        )
        return shuffle_into_shards(docs, 8, bucket_rows=100)

    sharded = build_shards(spark.range(1200))
    assert_balanced_contiguous_shards(sharded, 8)
    assert rows(sharded) == rows(
        build_shards(spark.range(1199, -1, -1, numPartitions=7))
    )
    duplicates_per_shard = Counter(rows(sharded.filter("doc_id = 0"), "shard"))
    assert (
        len(duplicates_per_shard) == 8
        and 30 < min(duplicates_per_shard.values())
        and max(duplicates_per_shard.values()) < 70
    )


def test_write_shards_preserves_edge_case_rows(spark, folder):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(100_000, 0),
        (4, "a"),
        (None, None),
        (None, None),
        *map(str, range(30)),
    ]
    docs = docs_table(spark, texts).withColumn("tags", F.create_map(F.lit(1), "text"))
    docs = with_clashing_columns(docs, "bucket", "key", "start", "slot")
    stored = write_shards(docs, folder, 4)
    assert_balanced_contiguous_shards(stored, 4)
    assert Counter(map(repr, stored.drop("shard", "slot").collect())) == Counter(
        map(repr, docs.drop("slot").collect())
    )
    for path in pathlib.Path(folder).glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_fewer_rows_than_shards(spark, folder):
    assert_balanced_contiguous_shards(
        shuffle_into_shards(docs_table(spark, ["a", "b", "c"]), 8), 8
    )
    assert write_shards(docs_table(spark, []), folder, 8).count() == 0


def test_manifest_lists_every_sample_document(spark, data_dir):
    manifest = shard_manifest(spark, f"{data_dir}/sf0.001")
    texts = rows(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), "doc_id", "text"
    )
    assert_balanced_contiguous_shards(manifest, 8)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert (
        rows(manifest, "doc_id", "size", "text_crc32", "law", "grown_shard") == expected
    )
