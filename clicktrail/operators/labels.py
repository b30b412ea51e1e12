"""Count matrices over attribute labels, in long format: ``attribute``, ``row_label``, ``col_label``, ``n``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.baskets import split_baskets
from clicktrail.operators.dimensions import item_labels
from clicktrail.operators.overlaps import symmetrize_pairs, compute_overlaps
from clicktrail.operators.sessions import SESSION
from clicktrail.operators.statistics import item_visit_counts
from clicktrail.sources.scratch import materialize


def label_counts(visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count visits per label, as a diagonal crosstab of each attribute against itself."""
    return (
        item_visit_counts(visits)
        .join(item_labels(catalog), "item_id")
        .groupBy(
            "attribute",
            F.col("label").alias("row_label"),
            F.col("label").alias("col_label"),
        )
        .agg(F.sum("visit_count").alias("n"))
    )


def session_label_counts(clean_visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count label co-occurrences over ordered pairs of distinct visits in the same session.

    Visit pairs are never enumerated. A session with ``a`` visits to one label and ``b`` to another contributes
    ``a * b`` pairs between the two labels, and ``a * (a - 1)`` pairs of the first label with itself.
    """
    members = materialize(
        clean_visits.join(item_labels(catalog), "item_id")
        .groupBy(*SESSION, "attribute", "label")
        .agg(F.count("*").alias("weight"))
    )
    diagonal = members.groupBy(
        "attribute",
        F.col("label").alias("row_label"),
        F.col("label").alias("col_label"),
    ).agg(F.sum(F.col("weight") * (F.col("weight") - 1)).alias("n"))
    baskets = split_baskets(
        members.select(
            F.struct(*SESSION, "attribute").alias("basket"),
            F.struct("attribute", "label").alias("item_id"),
            "weight",
        )
    )
    off_diagonal = symmetrize_pairs(compute_overlaps(baskets)).select(
        "item_id.attribute",
        F.col("item_id.label").alias("row_label"),
        F.col("neighbor_id.label").alias("col_label"),
        F.col("dot").alias("n"),
    )
    return diagonal.filter("n > 0").unionByName(off_diagonal)


def with_probabilities(counts: DataFrame) -> DataFrame:
    """Add each cell's row-normalized ``probability``. Matrix rows without a positive sum keep their raw counts."""
    row_total = F.sum("n").over(Window.partitionBy("attribute", "row_label"))
    return counts.withColumn(
        "probability",
        F.when(row_total > 0, F.col("n") / row_total).otherwise(F.col("n")),
    )


def combine_matrices(counts: DataFrame) -> DataFrame:
    """Sum the matrices of all attributes by label pair, merging identical labels across attributes."""
    return counts.groupBy("row_label", "col_label").agg(F.sum("n").alias("n"))
