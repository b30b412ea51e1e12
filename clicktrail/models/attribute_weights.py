"""Estimate how strongly a shared attribute value predicts the next visit.

The model is a logistic regression over every transition paired with every other catalog item. Pairs differ
only in which attributes match, so Spark computes one count per agreement pattern without materializing the
pairs, and the model is fitted on those few counts.
"""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.dimensions import get_attribute_columns
from clicktrail.sources.scratch import materialize
from clicktrail.sources.tables import literal_table

_TOLERANCE = 1e-9


def _totals_by_values(
    df: DataFrame, attributes: list[str], output_col: str
) -> DataFrame:
    """Sum ``n`` by attribute subset (the bitmask ``mask``) and combination of non-null ``values``."""

    def build_grouping_key(mask: int) -> Column:
        subset = [name for bit, name in enumerate(attributes) if mask >> bit & 1]
        return F.struct(
            F.lit(mask).alias("mask"),
            F.array(*subset).cast("array<string>").alias("values"),
        )

    return (
        df.select(
            "n",
            F.inline(F.array(*map(build_grouping_key, range(2 ** len(attributes))))),
        )
        .filter(~F.exists("values", F.isnull))
        .groupBy("mask", "values")
        .agg(F.sum("n").cast("decimal(19,0)").alias(output_col))
    )


def _count_agreement_patterns(
    transitions: DataFrame, catalog: DataFrame
) -> tuple[list[int], list[int]]:
    """Count observed transitions and candidate pairs per pattern, a bitmask of exactly the attributes that match."""
    attributes = get_attribute_columns(catalog)
    next_items = catalog.select("item_id", *attributes).toDF(
        "next_id", *(f"next_{name}" for name in attributes)
    )
    match_bits = [
        F.when(F.col(name) == F.col(f"next_{name}"), 1 << bit).otherwise(0)
        for bit, name in enumerate(attributes)
    ]
    transition_patterns = materialize(
        transitions.join(catalog, "item_id")
        .join(next_items, "next_id")
        .groupBy(*attributes, sum(match_bits).alias("pattern"))
        .agg(F.sum("n").alias("n"))
    )
    item_counts = _totals_by_values(
        catalog.withColumn("n", F.lit(1)), attributes, "items"
    )
    joined_counts = _totals_by_values(transition_patterns, attributes, "steps").join(
        item_counts, ["mask", "values"]
    )
    superset_counts = dict(
        joined_counts.groupBy("mask")
        .agg(F.sum(F.col("steps") * (F.col("items") - 1)))
        .collect()
    )
    observed_counts = dict(
        transition_patterns.groupBy("pattern").agg(F.sum("n")).collect()
    )

    masks = range(2 ** len(attributes))
    exact_counts = [
        sum(
            (-1) ** (superset ^ mask).bit_count()
            * int(superset_counts.get(superset, 0))
            for superset in masks
            if superset & mask == mask
        )
        for mask in masks
    ]
    return [observed_counts.get(mask, 0) for mask in masks], exact_counts


def _has_finite_fit(
    design: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> bool:
    """Check that ``design`` has full column rank and the outcomes are not separable (Albert and Anderson, 1984)."""
    n_terms = design.shape[1]
    if len(design) < n_terms or np.linalg.matrix_rank(design) < n_terms:
        return False
    signed_design = np.vstack([design[successes > 0], -design[successes < trials]])
    for rows in itertools.combinations(design, n_terms - 1):
        margins = signed_design @ np.linalg.svd(np.array(rows))[2][-1]
        if margins.min() > -_TOLERANCE or margins.max() < _TOLERANCE:
            return False
    return True


def fit_grouped_logistic(
    design: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> np.ndarray | None:
    """Fit maximum likelihood coefficients with Newton's method. Return ``None`` if no unique finite fit exists."""
    design, successes, trials = (
        values[trials > 0] for values in (design, successes, trials)
    )
    if not _has_finite_fit(design, successes, trials):
        return None
    coefficients = np.linalg.lstsq(
        design, np.log((successes + 0.5) / (trials - successes + 0.5)), rcond=None
    )[0]
    for _ in range(500):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (trials * probabilities * (1 - probabilities)) @ design
        step = np.linalg.solve(hessian, design.T @ (successes - trials * probabilities))
        # Damp the step so that no log odds changes by more than 1, which prevents overshooting.
        max_logit_change = np.abs(design @ step).max()
        coefficients += step / max(1.0, max_logit_change)
        if max_logit_change < _TOLERANCE:
            break
    return coefficients


def attribute_odds_ratios(transitions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``odds_ratio`` of the intercept and each attribute. All are null if no unique finite fit exists."""
    terms = ["intercept", *get_attribute_columns(catalog)]
    successes, trials = (
        np.array(counts, dtype=float)
        for counts in _count_agreement_patterns(transitions, catalog)
    )
    design = np.array(
        [
            [1, *(mask >> bit & 1 for bit in range(len(terms) - 1))]
            for mask in range(len(trials))
        ],
        float,
    )
    coefficients = fit_grouped_logistic(design, successes, trials)
    ratios = (
        [None] * len(terms) if coefficients is None else np.exp(coefficients).tolist()
    )
    return literal_table(
        catalog.sparkSession, zip(terms, ratios), "term string, odds_ratio double"
    )
