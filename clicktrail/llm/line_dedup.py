"""Remove exact and near-duplicate lines across a corpus, using only Spark built-in functions.

Exact duplicates are merged first. Each distinct line gets a MinHash signature of its character shingles and is assigned
to buckets by LSH banding. Lines that share a bucket are verified by exact Jaccard similarity, union-find groups the
matches into connected components, and the first line of each component is kept.

To avoid generating all pairs in a bucket, its lines are first compared with a representative (its most frequent line),
which clusters a group of variants in linear time. A second pass considers only lines that are still in different
components, and prunes pairs with lossless similarity bounds based on their shingle set sizes and bitmaps.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.rows import join_decisions
from clicktrail.operators.graph import find_component_roots
from clicktrail.partitioning import prepare_skew_join_lookup, repartition_for_fanout
from clicktrail.session import configured
from clicktrail.sources.scratch import materialize, release, materialize_and_release

_WHITE_SPACE = " \t\r\x0b\x0c"
# Lines are shingled in fixed-width UTF-32, so a character's byte offset can be computed directly.
_CHAR_BYTES = 4
_MAX_HOT_BUCKETS = 10_000
_HOT_BUCKET_SAMPLE_FRACTION = 0.01
_MINORITY_LINES_PER_TASK = 1024
BITMAP_COLUMNS = [f"bits{word}" for word in range(16)]
# Intermediate tables hold hashes and distinct lines, which do not benefit from Parquet dictionary encoding.
_NO_DICTIONARY_CONF = {"parquet.enable.dictionary": "false"}
# Each task groups its shingles by line and bin. Size Spark's fast hash map so that all of these groups fit.
_HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"
}
# Each row updates only a few filtered aggregates. In a single generated function, skipping the rest is almost free.
_FILTERED_AGG_CONF = {"spark.sql.codegen.aggregate.splitAggregateFunc.enabled": "false"}


@dataclass(frozen=True)
class LineSimilarity:
    """Matches lines whose Jaccard similarity over shingles of ``shingle_chars`` characters is at least ``threshold``.

    With the default bands, recall is 0.99 for pairs at the threshold and 0.9999 for pairs with similarity 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 7
    bands: int = 9
    rows_per_band: int = 4

    def band_keys(self, lines: DataFrame) -> DataFrame:
        """Compute the LSH ``buckets`` for each ``line_id``, one per band.

        Shingles are hashed into as many bins as there are bands, and each MinHash value is taken from a designated bin
        (as in Dahlgaard, Knudsen and Thorup, 2017). A shingle is therefore hashed once per band row instead of once per
        value. If the designated bin is empty, the value is derived from the minima of the other bins.
        """
        rows = range(self.rows_per_band)
        positions = F.sequence(
            F.lit(1), self._last_place(F.col("chars")), F.lit(_CHAR_BYTES)
        )
        bin_minima = (
            lines.select("line_id", F.encode("line", "UTF-32").alias("chars"))
            .withColumn("place", F.explode_outer(positions))
            .select(
                "line_id", self._shingle(F.col("chars"), F.col("place")).alias("hash")
            )
            # Group by bin first. Otherwise a line's groups land in adjacent hash table slots and cause collision runs.
            .groupBy(F.expr(f"(hash >>> 1) % {self.bands}").alias("bin"), "line_id")
            .agg(*(F.expr(f"min(xxhash64(hash ^ {row})) AS row{row}") for row in rows))
        )
        bin_filters = [f"FILTER (WHERE bin = {bin_id})" for bin_id in range(self.bands)]
        pivot_exprs = (
            ", ".join(f"min(row{row}) {bin_filter}" for bin_filter in bin_filters)
            for row in rows
        )
        arrays = (
            F.expr(f"array({pivot_expr}) AS row{row}")
            for row, pivot_expr in enumerate(pivot_exprs)
        )
        bin_minima = bin_minima.groupBy("line_id").agg(
            F.count("*").alias("n_bins"), *arrays
        )

        def get_bin_min(band: Column, row: int) -> Column:
            # Each band uses two bins. With more, one differing shingle in a short line would change too many band keys.
            return F.get(f"row{row}", (band + row % 2) % self.bands)

        def densify(band: Column, row: int) -> Column:
            rehashed_minima = F.transform(
                F.array_compact(f"row{row}"), lambda bin_min: F.xxhash64(band, bin_min)
            )
            return F.coalesce(get_bin_min(band, row), F.array_min(rehashed_minima))

        # Spark interprets lambdas. Most lines have no empty bins, so they get the same keys from a codegen fast path.
        bands = [F.lit(band) for band in range(self.bands)]
        direct = F.array(
            *(
                F.xxhash64(band, *(get_bin_min(band, row) for row in rows))
                for band in bands
            )
        )
        densified = F.transform(
            F.array(*bands),
            lambda band: F.xxhash64(band, *(densify(band, row) for row in rows)),
        )
        keys = F.when(F.col("n_bins") == self.bands, direct).otherwise(densified)
        return bin_minima.select("line_id", keys.alias("buckets"))

    def in_company(self, entries: DataFrame) -> DataFrame:
        """Keep ``entries`` (``line_id``, ``bucket``) that share a bucket with another line."""
        same_bucket = F.expr(
            "own.bucket = other.bucket AND own.line_id != other.line_id"
        )
        return entries.alias("own").join(
            entries.alias("other").hint("shuffle_hash"), same_bucket, "left_semi"
        )

    def verify(self, pairs: DataFrame, lines: DataFrame) -> DataFrame:
        """Keep the pairs of line ids (``a``, ``b``) whose exact Jaccard similarity reaches the threshold."""
        texts = lines.select("line_id", "line")
        pairs = pairs.join(texts.toDF("a", "line_a"), "a").join(
            texts.toDF("b", "line_b"), "b"
        )
        scored = self._measured(repartition_for_fanout(pairs, "a", "b"))
        # The explode blocks predicate pushdown, which would move the filter and the shingling below the shuffle.
        scored = scored.select(
            "a", "b", F.explode(F.array("similarity")).alias("similarity")
        )
        return scored.filter(F.col("similarity") >= self.threshold).select("a", "b")

    def outlines(self, lines: DataFrame) -> DataFrame:
        """Build a sketch for each ``line_id``: its shingle set ``size`` and a bitmap where each shingle flips one bit.

        The ``size_class`` values of similar lines differ by at most one.
        """
        size_class = F.floor(F.log("size") / (1e-6 - math.log(self.threshold)))
        return self._bitmaps(repartition_for_fanout(lines, "line_id")).withColumn(
            "size_class", size_class
        )

    def may_link(self, prefix: str) -> Column:
        """Check whether the similarity upper bound from two sketches reaches the threshold.

        The second sketch's column names start with ``prefix``. Each differing bit implies at least one shingle that
        occurs in only one of the lines.
        """
        hamming_distance = sum(
            F.expr(f"double(bit_count({name} ^ {prefix}{name}))")
            for name in BITMAP_COLUMNS
        )
        total_size = F.col("size") + F.col(f"{prefix}size")
        return (total_size - hamming_distance) / (
            total_size + hamming_distance
        ) >= self.threshold

    def _measured(self, pairs: DataFrame) -> DataFrame:
        shingled = pairs.withColumns(
            {"of_a": self._shingles("line_a"), "of_b": self._shingles("line_b")}
        )
        # A sentinel separates the two lines. Its position in the union gives the first line's distinct shingle count.
        with_union = shingled.withColumn(
            "united", F.array_distinct(F.concat("of_a", F.array(F.lit(0)), "of_b"))
        )
        union_size = F.array_size("united") - 1

        def compute_jaccard(shingles_b: Column) -> Column:
            return (
                F.array_position("united", 0)
                - 1
                + F.array_size(shingles_b)
                - union_size
            ) / union_size

        # Treating the second line's shingles as distinct gives an upper bound. Skip the exact value if that is too low.
        may_match = compute_jaccard(F.col("of_b")) >= self.threshold
        return with_union.withColumn(
            "similarity", F.when(may_match, compute_jaccard(F.array_distinct("of_b")))
        )

    def _bitmaps(self, lines: DataFrame) -> DataFrame:
        bitmap = (
            F.expr(f"nvl(bit_xor(bit) FILTER (WHERE word = {n}), 0) AS {name}")
            for n, name in enumerate(BITMAP_COLUMNS)
        )
        return (
            lines.select(
                "line_id", F.array_distinct(self._shingles("line")).alias("shingles")
            )
            .select("line_id", F.explode_outer("shingles").alias("hash"))
            .selectExpr(
                "line_id",
                f"(hash >>> 6) % {len(BITMAP_COLUMNS)} AS word",
                "1L << int(hash & 63) AS bit",
            )
            .groupBy("line_id")
            .agg(F.count("*").alias("size"), *bitmap)
        )

    def _last_place(self, chars: Column) -> Column:
        return F.greatest(
            F.length(chars) - _CHAR_BYTES * self.shingle_chars + 1, F.lit(1)
        )

    def _shingle(self, chars: Column, position: Column) -> Column:
        return F.xxhash64(
            F.substring(chars, position, _CHAR_BYTES * self.shingle_chars)
        )

    def _shingles(self, line_col: str) -> Column:
        def hash_shingles(chars: Column) -> Column:
            positions = F.sequence(
                F.lit(1), self._last_place(chars), F.lit(_CHAR_BYTES)
            )
            return F.transform(
                positions, lambda position: self._shingle(chars, position)
            )

        # Bind the encoded line to a lambda variable so it is built once. A column would be copied for every shingle.
        return F.transform(F.array(F.encode(line_col, "UTF-32")), hash_shingles)[0]


def _trim_line(line: Column) -> Column:
    """Strip surrounding whitespace. Trimming scans the whole line, so it is applied only where needed."""
    needs_trim = reduce(
        or_, (line.startswith(space) | line.endswith(space) for space in _WHITE_SPACE)
    )
    return F.when(needs_trim, F.btrim(line, F.lit(_WHITE_SPACE))).otherwise(line)


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line`` with its count (``copies``) and first occurrence (``first``)."""
    exploded = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode(F.split("text", "\n"))
    )
    lines = exploded.select(
        "doc_id", F.col("pos").alias("line_no"), _trim_line(F.col("col")).alias("line")
    )
    return (
        lines.filter(F.col("line") != "")
        .groupBy(F.xxhash64("line").alias("line_id"))
        .agg(
            F.first("line").alias("line"),
            F.count("*").alias("copies"),
            F.min(F.struct("doc_id", "line_no")).alias("first"),
        )
    )


def _find_shared_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the (``line_id``, ``bucket``) entries of all buckets with more than one line.

    To avoid skew, hot buckets are detected from a sample and their entries are selected with a broadcast join. The
    remaining entries are checked for shared buckets in one shuffle. Sampling affects the execution path, not the result.
    """

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select("line_id", F.explode("buckets").alias("bucket"))

    with configured(lines.sparkSession, _HIGH_CARDINALITY_AGG_CONF):
        keys = materialize(similarity.band_keys(lines))
    hot = (
        explode_buckets(keys.sample(_HOT_BUCKET_SAMPLE_FRACTION, seed=0))
        .groupBy("bucket")
        .count()
        .filter("count > 1")
    )
    hot = materialize(hot.orderBy(F.desc("count")).limit(_MAX_HOT_BUCKETS))
    hot_entries, other_entries = (
        explode_buckets(keys)
        .join(F.broadcast(hot), "bucket", how)
        .select("line_id", "bucket")
        for how in ("left_semi", "left_anti")
    )
    return materialize_and_release(
        hot_entries.union(similarity.in_company(other_entries)), keys, hot
    )


def _distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    ordered_pairs = df.select(
        F.least(left_col, right_col).alias("a"),
        F.greatest(left_col, right_col).alias("b"),
    )
    return ordered_pairs.filter("a < b").distinct()


def _pair_with_representatives(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair each line in a bucket with the bucket's most frequent line."""
    with_counts = members.join(lines.select("line_id", "copies"), "line_id")
    representatives = with_counts.groupBy("bucket").agg(
        F.max(F.struct("copies", "line_id"))["line_id"].alias("leader")
    )
    return _distinct_pairs(
        members.join(prepare_skew_join_lookup(representatives), "bucket"),
        "line_id",
        "leader",
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "line_id"), "line_id", "left")
    return joined.withColumn("root", F.coalesce("root", "line_id"))


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``is_stray`` flags minority lines, meaning those outside the bucket's largest component. Two-line buckets are
    skipped: one line was the representative, so the pair has already been compared.
    """
    members = _with_roots(members, roots)
    unresolved_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root")).alias("main"),
            F.sum("count").alias("total"),
        )
        .filter("total > main.count AND total > 2")
    )
    return members.join(prepare_skew_join_lookup(unresolved_buckets), "bucket").select(
        "bucket",
        "line_id",
        "root",
        (F.col("root") != F.col("main.root")).alias("is_stray"),
        F.ceil((F.col("total") - F.col("main.count")) / _MINORITY_LINES_PER_TASK).alias(
            "parts"
        ),
    )


def _pair_across_components(
    unresolved: DataFrame, sketches: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Pair minority lines with candidate matches from other components in the same bucket.

    The join key is salted to spread buckets with many minority lines across tasks.
    """
    members = unresolved.join(sketches, "line_id")
    minority_lines = members.filter("is_stray").select(
        "bucket",
        F.pmod("line_id", "parts").alias("part"),
        *(
            F.col(name).alias(f"stray_{name}")
            for name in ("line_id", "root", "size", *BITMAP_COLUMNS)
        ),
        F.explode(F.sequence(F.col("size_class") - 1, F.col("size_class") + 1)).alias(
            "size_class"
        ),
    )
    replicated_members = members.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    in_other_component = ~F.col("is_stray") | (F.col("root") < F.col("stray_root"))
    pairs = minority_lines.join(replicated_members, ["bucket", "part", "size_class"])
    return _distinct_pairs(
        pairs.filter(in_other_component & similarity.may_link("stray_")),
        "line_id",
        "stray_line_id",
    )


def _find_line_components(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Find the connected components of similar lines, in the format returned by ``find_component_roots``."""
    members = _find_shared_buckets(lines, similarity)
    candidates = members.select("line_id").distinct().hint("shuffle_hash")
    candidates = materialize(lines.join(candidates, "line_id").drop("first"))
    roots = find_component_roots(
        similarity.verify(_pair_with_representatives(members, candidates), candidates)
    )

    unresolved = materialize_and_release(
        _find_unresolved_members(members, roots), members
    )
    candidates = materialize_and_release(
        candidates.join(unresolved, "line_id", "left_semi"), candidates
    )
    sketches = materialize(similarity.outlines(candidates))
    edges = similarity.verify(
        _pair_across_components(unresolved, sketches, similarity), candidates
    )
    roots = find_component_roots(edges.union(roots))
    release(unresolved, candidates, sketches)
    return roots


def _kept_line_numbers(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the line numbers to keep for each ``doc_id``: the first occurrence in each component."""
    lines = materialize(_distinct_lines(docs), bucket_by="line_id")
    positions = lines.select("line_id", "first")
    roots = _find_line_components(lines, similarity)
    members = roots.select(
        F.explode(F.array("node", "root")).alias("line_id"), "root"
    ).distinct()
    members = materialize(positions.join(members.hint("shuffle_hash"), "line_id"))
    earliest = prepare_skew_join_lookup(
        members.groupBy("root").agg(F.min("first").alias("earliest"))
    )
    duplicates = (
        members.join(earliest, "root").filter("first > earliest").select("line_id")
    )
    deduped = positions.join(
        duplicates.hint("shuffle_hash"), "line_id", "left_anti"
    ).select("first.*")
    return materialize_and_release(
        deduped.groupBy("doc_id").agg(F.collect_list("line_no").alias("kept")),
        lines,
        members,
    )


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    drop_emptied: bool = False,
) -> DataFrame:
    """Deduplicate lines in ``text``, keeping the first of each group of similar lines by ``doc_id`` and line number.

    Text is split on line feeds, and lines are compared without surrounding whitespace. Lines and shingles are
    identified by 64-bit hashes, and a line shorter than a shingle counts as one shingle. Blank lines are always kept.
    With ``drop_emptied``, documents that lose all of their non-blank lines are dropped.

    Rows with null or empty text, or with a null id, are returned unchanged. Rows that share an id keep the union of
    their retained line numbers. All other columns are preserved, and empty input produces empty output.
    """
    with configured(docs.sparkSession, _NO_DICTIONARY_CONF | _FILTERED_AGG_CONF):
        lines_to_keep = _kept_line_numbers(docs, similarity).hint("shuffle_hash")
    joined = join_decisions(docs, lines_to_keep, "left").withColumn(
        "lines", F.split("row.text", "\n")
    )
    blanks = F.array_compact(
        F.transform(
            "lines", lambda line, line_no: F.when(_trim_line(line) == "", line_no)
        )
    )
    skip_dedup = F.col("doc_id").isNull() | F.col("row.text").isNull()
    if drop_emptied:
        joined = joined.filter(
            skip_dedup
            | F.col("kept").isNotNull()
            | (F.array_size(blanks) == F.array_size("lines"))
        )
    line_numbers = F.sort_array(F.array_union(F.coalesce("kept", F.array()), blanks))
    text = F.array_join(
        F.transform(line_numbers, lambda line_no: F.get("lines", line_no)), "\n"
    )
    row = F.col("row").withField(
        "text", F.when(skip_dedup, F.col("row.text")).otherwise(text)
    )
    return joined.select(row.alias("row")).select("row.*")


def restore_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each row in ``docs`` with its ``text`` from before line deduplication.

    The text is restored from the matching id in ``originals`` if the original contains all of the row's lines.
    Otherwise the row keeps its current text. Duplicate ids in ``originals`` produce duplicate ids in the result.
    """
    joined = docs.select("doc_id", "text").join(
        originals.selectExpr("doc_id", "text AS original"), "doc_id", "left"
    )
    is_subset = (
        F.array_size(F.array_except(F.split("text", "\n"), F.split("original", "\n")))
        == 0
    )
    return joined.select(
        "doc_id",
        F.when(is_subset, F.col("original")).otherwise(F.col("text")).alias("text"),
    )
