"""Input validation errors and checks."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """An input table or file does not match the expected schema or format."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise an ``InputError`` listing any required ``columns`` missing from ``df``."""
    present = df.columns
    missing = [column for column in columns if column not in present]
    if missing:
        raise InputError(
            f"{table_name} lacks the required column(s) {', '.join(missing)}; it has {present}"
        )
