"""Weight and score expressions shared by all models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_weight(interaction: Column) -> Column:
    """Return ``interaction`` as a weight, or null if it is null, negative, infinite or NaN."""
    return F.when((interaction >= 0) & (interaction < float("inf")), interaction)


def rank_key(score: Column | str, decimals: int | None) -> Column:
    """Return a sort key for ``score`` rounded to ``decimals``, or the raw score if ``decimals`` is ``None``.

    Floating-point sums vary slightly with the order of addition. Ranking on the rounded key treats such
    scores as ties, so rankings do not depend on partitioning.
    """
    score = F.col(score) if isinstance(score, str) else score
    return score if decimals is None else F.floor(score * 10.0**decimals + 0.5)
