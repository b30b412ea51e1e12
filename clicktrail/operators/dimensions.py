"""Item and user dimension tables, deduplicated to one row per id."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.errors import require_columns
from clicktrail.partitioning import prepare_skew_join_lookup

ATTRIBUTES = ("category", "hair", "eyes")


def _deduplicate_by_key(
    df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    row = F.struct(*value_cols)
    error_message = F.format_string(f"{key} %s has conflicting rows", key)
    return prepare_skew_join_lookup(
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(row).alias("lowest"), F.max(row).alias("highest"))
        .filter(
            F.assert_true(F.col("lowest") == F.col("highest"), error_message).isNull()
        )
        .select(key, "lowest.*")
    )


def build_item_catalog(
    items: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return ``item_id`` and the attributes cast to strings. Missing attributes are added as null, with a warning.

    Duplicate rows are removed. Conflicting rows for an id fail the job that evaluates the result.
    """
    require_columns(items, ["item_id"], "the item table")
    missing = [name for name in attributes if name not in items.columns]
    for name in missing:
        warnings.warn(
            f"the item table has no {name} column; it is taken as null", stacklevel=2
        )
    attribute_exprs = {
        name: (F.lit(None) if name in missing else F.col(name)).cast("string")
        for name in attributes
    }
    return _deduplicate_by_key(
        items.withColumns(attribute_exprs), "item_id", attributes
    )


def build_user_dimension(users: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``country``, handling duplicates and conflicts as in ``build_item_catalog``."""
    require_columns(users, ["user_id", "country"], "the user table")
    return _deduplicate_by_key(users, "user_id", ["country"])


def get_attribute_columns(catalog: DataFrame) -> list[str]:
    """Return the catalog's attribute column names in schema order."""
    return [name for name in catalog.columns if name != "item_id"]


def item_labels(catalog: DataFrame) -> DataFrame:
    """Unpivot the catalog to ``item_id``, ``attribute`` and ``label``, dropping null labels."""
    return catalog.unpivot(
        "item_id", get_attribute_columns(catalog), "attribute", "label"
    ).dropna(subset="label")


def with_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each item's ``category``, dropping rows whose item has none."""
    return df.join(catalog.select("item_id", "category").dropna(), "item_id")


def enrich_visits(visits: DataFrame, catalog: DataFrame, users: DataFrame) -> DataFrame:
    """Left-join item attributes and user country onto visits, with a match flag for each dimension."""
    return (
        visits.join(catalog.withColumn("item_listed", F.lit(True)), "item_id", "left")
        .join(users.withColumn("user_listed", F.lit(True)), "user_id", "left")
        .fillna(False, ["item_listed", "user_listed"])
    )
