"""Give every file a licence, from its own text or the nearest licence file above it, with built-in functions alone.

Passages are compared with templates by the cosine of sparse TF-IDF vectors, computed as a join on terms. Terms are
weighed by how few templates use them, so the words that tell licences apart decide. Two exact bounds on the cosine are
applied while the files are scanned, so ordinary prose is neither stored nor shuffled.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.license_templates import NO_ASSERTION, RIGHTS_RESERVED
from clicktrail.partitioning import prepare_skew_join_lookup
from clicktrail.sources.scratch import materialize, materialize_and_release

LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?$"

_TERM = r"[\p{L}\p{N}]++(?:\.\p{N}++)*+"
_PARAGRAPH_BREAK = r"\n[ \t\r]*+\n"
_SENTENCE_BREAK = r"\n|[.!?] "

# A licence file of more characters grants something, so a reservation of rights in it does not name its licence.
MAX_RESERVATION_CHARS = 500

_ROUNDING = 1e-6


def _terms() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_TERM), 0)


def _passages(files: DataFrame, has_key_term: Column, may_match: Column) -> DataFrame:
    """The header blocks, sentences and whole licence files that pass both bounds, wherever in a file they stand."""
    in_license_file = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    whole = F.when(F.col("in_license_file"), F.array("text")).otherwise(F.array())
    parts = F.concat(
        whole, F.split("text", _PARAGRAPH_BREAK), F.split("text", _SENTENCE_BREAK)
    )
    return (
        files.filter(has_key_term)
        .withColumn("in_license_file", in_license_file)
        .withColumn(
            "in_grant",
            F.col("in_license_file") & (F.length("text") > MAX_RESERVATION_CHARS),
        )
        .select(
            "file_key", "in_license_file", "in_grant", F.explode(parts).alias("text")
        )
        .filter(has_key_term & may_match)
        .withColumn("text_key", F.xxhash64("text", "in_license_file"))
    )


def _term_frequencies(texts: DataFrame, *carried: str) -> DataFrame:
    """The damped frequency ``tf`` of each ``term`` in each distinct text."""
    terms = texts.dropDuplicates(["text_key"]).select(
        "text_key", *carried, F.explode(_terms()).alias("term")
    )
    return terms.groupBy(terms.columns).agg((1 + F.log(F.count("*"))).alias("tf"))


def _template_vectors(templates: DataFrame) -> tuple[DataFrame, Column]:
    """The terms of all templates with ``idf``, ``weight`` and the template's ``size``; and the idf of other terms."""
    templates = templates.select("license", "text").dropna().distinct()
    templates = templates.withColumn("text_key", F.xxhash64("license", "text"))
    n_templates = templates.count()
    terms = _term_frequencies(templates)

    def idf(users: Column) -> Column:
        return 1 + F.log((1 + n_templates) / (1 + users))

    weighted = terms.join(
        terms.groupBy("term").agg(idf(F.count("*")).alias("idf")), "term"
    )
    weighted = weighted.withColumn("weight", F.col("tf") * F.col("idf"))
    sizes = weighted.groupBy("text_key").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("size")
    )
    vectors = (
        weighted.join(sizes, "text_key")
        .join(templates, "text_key")
        .withColumnRenamed("text_key", "template")
    )
    return vectors.select("template", "license", "size", "term", "idf", "weight"), idf(
        F.lit(0)
    )


def _has_key_term(vectors: DataFrame, min_similarity: float) -> Column:
    """Whether a text has one of the terms that any part of it needs to reach ``min_similarity`` with any template.

    The cosine is at most the share of a template's size that lies in the terms it has in common with the passage. So
    each template gives terms until the rest falls short. Any order is exact; long and rare terms let least prose pass.
    """
    order = Window.partitionBy("template").orderBy(
        F.length("term") ** 2 * F.col("idf"), "term"
    )
    bound = F.sqrt(F.sum(F.col("weight") ** 2).over(order)) / F.col("size")
    needed = vectors.withColumn("bound", bound).filter(
        F.col("bound") >= min_similarity - _ROUNDING
    )
    key_terms = sorted(term for (term,) in needed.select("term").distinct().collect())
    return F.exists(_terms(), lambda term: term.isin(key_terms))


def _may_match(
    vectors: DataFrame, unknown_idf: Column, min_similarity: float
) -> Column:
    """Whether a passage would reach ``min_similarity`` if one template gave each of its terms the highest weight.

    A term that no template uses adds nothing to the product, and at least its idf to the passage's own norm.
    """
    known = (
        vectors.groupBy("term", "idf")
        .agg(F.max(F.col("weight") / F.col("size")))
        .orderBy("idf")
        .collect()
    )
    if not known:
        return F.lit(False)
    vocabulary = [row[0] for row in known]
    listed, idfs, highest = (F.lit(np.array(column)) for column in zip(*known))

    def may_reach(terms: Column) -> Column:
        def weighed(term: Column) -> Column:
            place = F.array_position(listed, term).cast("int")
            tf = 1 + F.log(
                F.array_size(terms) - F.array_size(F.array_remove(terms, term))
            )
            if_known = F.array(
                tf * F.element_at(idfs, place), F.element_at(highest, place)
            )
            return F.when(term.isin(vocabulary), if_known).otherwise(
                F.array(unknown_idf, F.lit(0.0))
            )

        return F.aggregate(
            F.transform(F.array_distinct(terms), weighed),
            F.expr("struct(0D AS dot, 0D AS squares)"),
            lambda sums, weights: F.struct(
                (sums["dot"] + weights[0] * weights[1]).alias("dot"),
                (sums["squares"] + weights[0] * weights[0]).alias("squares"),
            ),
            lambda sums: sums["dot"]
            >= (min_similarity - _ROUNDING) * F.sqrt(sums["squares"]),
        )

    # As a lambda variable the terms are extracted once, and not again for each of them.
    return F.exists(F.array(_terms()), may_reach)


def _find_nearest_templates(
    passages: DataFrame, vectors: DataFrame, unknown_idf: Column
) -> DataFrame:
    """For each distinct passage, the ``license``, ``similarity`` and ``size`` of the most similar template.

    A lone word can be a licence's name by chance, so outside licence files a template must share two terms.
    """
    users = F.collect_list(F.struct("template", "license", "size", "weight"))
    postings = materialize(
        vectors.groupBy("term").agg(F.first("idf").alias("idf"), users.alias("users"))
    )

    terms = _term_frequencies(passages, "in_license_file").join(
        postings, "term", "left"
    )
    dots = (
        terms.withColumn("own_weight", F.col("tf") * F.coalesce("idf", unknown_idf))
        .withColumn(
            "norm",
            F.sqrt(
                F.sum(F.col("own_weight") ** 2).over(Window.partitionBy("text_key"))
            ),
        )
        .select("text_key", "in_license_file", "own_weight", "norm", F.inline("users"))
        .groupBy("text_key", "in_license_file", "template", "license", "size")
        .agg(
            F.sum(F.col("own_weight") / F.col("norm") * F.col("weight")).alias("dot"),
            F.count("*").alias("n_shared"),
        )
        .filter("in_license_file OR n_shared > 1")
    )
    similarity = F.round(F.col("dot") / F.col("size"), 9).alias("similarity")
    best = F.max(F.struct(similarity, "license", F.round("size", 9).alias("size")))
    nearest = dots.groupBy("text_key").agg(best.alias("best"))
    return materialize_and_release(nearest.select("text_key", "best.*"), postings)


def _detect_declared_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """The licence that each file states itself. Of several, the match with the most evidence wins."""
    vectors, unknown_idf = _template_vectors(templates)
    vectors = materialize(vectors)
    bounds = _has_key_term(vectors, min_similarity), _may_match(
        vectors, unknown_idf, min_similarity
    )
    passages = materialize(_passages(files, *bounds))
    nearest = _find_nearest_templates(passages, vectors, unknown_idf)
    matched = passages.join(
        nearest.filter(F.col("similarity") >= min_similarity), "text_key"
    )
    matched = matched.filter(F.col("license") != NO_ASSERTION)
    matched = matched.filter(
        ~(F.col("in_grant") & (F.col("license") == RIGHTS_RESERVED))
    )
    best = F.max(
        F.struct(F.col("similarity") * F.col("size"), "license", "similarity")
    ).alias("best")
    stated = (
        matched.groupBy("file_key")
        .agg(best)
        .select("file_key", "best.license", "best.similarity")
    )
    return materialize_and_release(stated, vectors, passages, nearest)


def _directory(path: Column) -> Column:
    """The folders of a path, each behind one slash; empty for the top folder."""
    return F.regexp_replace(
        F.regexp_replace(F.concat(F.lit("/"), path), r"/(?:\.?/)++", "/"),
        "/[^/]*+$",
        "",
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """For each ``directory``, the best recognised licence file in the nearest folder at or above it, as ``above``."""
    declared = (
        files.filter(F.col("path").rlike(LICENSE_FILE) & F.col("license").isNotNull())
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.max(F.struct("similarity", "license", "path")).alias("above"))
    )
    depths = F.sequence(F.lit(1), F.array_size(F.split("directory", "/")))
    ancestors = (
        files.select("directory")
        .distinct()
        .select("directory", F.explode(depths).alias("depth"))
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.expr("substring_index(directory, '/', depth)")
    )
    offered = ancestors.join(prepare_skew_join_lookup(declared), "ancestor")
    return offered.groupBy("directory").agg(F.max_by("above", "depth").alias("above"))


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """One row per row of ``files`` (``doc_id``, ``path``, ``text``), judged by ``templates`` (``license``, ``text``).

    The columns are ``doc_id``, ``path``, ``license``, ``origin`` (``license_file``, ``header`` or ``inherited``), the
    ``similarity`` of the match and the ``license_path`` at which it was made. The last four are null if no licence
    applies. A file's own statement goes before an inherited one, and ties go to the last licence name.

    A null or empty text states nothing but can inherit, and a long one is searched to its end. A file without a path
    neither inherits nor hands down. Rows with the same id and path are one file, and each gets its result. Other
    columns are ignored, and no rows give no rows.
    """
    files = files.select(
        "doc_id", "path", "text", F.xxhash64("doc_id", "path").alias("file_key")
    )
    stated = _detect_declared_licenses(files, templates, min_similarity)
    placed = (
        files.drop("text")
        .join(stated, "file_key", "left")
        .withColumn("directory", _directory(F.col("path")))
    )
    placed = materialize_and_release(placed, stated)

    states = F.col("license").isNotNull()
    own_origin = F.when(F.col("path").rlike(LICENSE_FILE), "license_file").otherwise(
        "header"
    )
    return placed.join(
        prepare_skew_join_lookup(_resolve_inherited_licenses(placed)),
        "directory",
        "left",
    ).select(
        "doc_id",
        "path",
        F.coalesce("license", "above.license").alias("license"),
        F.when(states, own_origin)
        .when(F.col("above").isNotNull(), "inherited")
        .alias("origin"),
        F.coalesce("similarity", "above.similarity").alias("similarity"),
        F.when(states, F.col("path"))
        .otherwise(F.col("above.path"))
        .alias("license_path"),
    )
