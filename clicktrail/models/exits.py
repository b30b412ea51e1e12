"""Session exit prediction: estimate whether each visit is the last in its session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.numbers import usable_weight
from clicktrail.functions.times import floor_to
from clicktrail.models.logistic import LogisticModel
from clicktrail.operators.sessions import (
    SESSION,
    SESSION_GAP,
    VISIT_ORDER,
    filter_complete_visits,
    session_number,
    aggregate_time_spans,
)

FEATURES = (
    "strength",
    "no_strength",
    "opens_session",
    "depth",
    "time_in_session",
    "own_exit_rate",
)

# Smoothing prior for the exit rate: a new user is treated as having had one session of this many visits.
_PRIOR_VISITS = 5


def _count_prior_visits(partition_cols: list[str], order_col: str) -> Column:
    return F.sum("n").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("n")


def _running_totals_by_second(visits: DataFrame, session_gap: int) -> DataFrame:
    """Compute running user and session visit counts before each second in which the user has a visit.

    Windows run over per-second counts within a time slot and per-slot counts within a user, never over raw visits.
    """
    visits_with_slot = visits.withColumn("slot", floor_to("unix_ts", session_gap))
    session_window = Window.partitionBy(*SESSION)
    slot_totals = (
        aggregate_time_spans(visits_with_slot, "slot", F.count("*").alias("n"))
        .withColumn("session_id", session_number(session_gap))
        .select(
            *SESSION,
            "slot",
            _count_prior_visits(["user_id"], "slot").alias("user_visits"),
            _count_prior_visits(SESSION, "slot").alias("session_visits"),
            F.min("first_ts").over(session_window).alias("session_start"),
            F.max("last_ts").over(session_window).alias("session_end"),
        )
    )
    return (
        visits_with_slot.groupBy("user_id", "slot", "unix_ts")
        .agg(F.count("*").alias("n"), F.max("event_seq").alias("last_seq"))
        .withColumn("slot_visits", _count_prior_visits(["user_id", "slot"], "unix_ts"))
        .join(slot_totals, ["user_id", "slot"])
    )


def build_exit_examples(visits: DataFrame, session_gap: int = SESSION_GAP) -> DataFrame:
    """Label each complete visit with ``is_exit`` and compute ``FEATURES`` from that visit and earlier ones only."""
    interaction = (
        F.col("interaction")
        if "interaction" in visits.columns
        else F.lit(None).cast("double")
    )
    visits = filter_complete_visits(visits).select(
        "user_id", *VISIT_ORDER, usable_weight(interaction).alias("weight")
    )
    session_depth = F.col("session_visits") + F.col("slot_visits")
    earlier_visits = F.col("user_visits") + F.col("slot_visits")
    return visits.join(
        _running_totals_by_second(visits, session_gap), ["user_id", "unix_ts"]
    ).select(
        "event_seq",
        "unix_ts",
        (
            (F.col("unix_ts") == F.col("session_end"))
            & (F.col("event_seq") == F.col("last_seq"))
        ).alias("is_exit"),
        F.log1p(F.coalesce("weight", F.lit(0.0))).alias("strength"),
        F.isnull("weight").alias("no_strength"),
        (session_depth == 0).alias("opens_session"),
        F.log1p(session_depth).alias("depth"),
        F.log1p(F.col("unix_ts") - F.col("session_start")).alias("time_in_session"),
        F.log((F.col("session_id") + 1) / (earlier_visits + _PRIOR_VISITS)).alias(
            "own_exit_rate"
        ),
    )


def train_exit_model(
    examples: DataFrame, cutoff_ts: int, session_gap: int = SESSION_GAP
) -> LogisticModel:
    """Train on visits at least ``session_gap`` before ``cutoff_ts``, so that their labels are known at the cutoff."""
    return LogisticModel.fit(
        examples.filter(F.col("unix_ts") <= cutoff_ts - session_gap),
        FEATURES,
        "is_exit",
    )


def predict_exits(examples: DataFrame, model: LogisticModel) -> DataFrame:
    """Return ``event_seq``, the ``is_exit`` label and the predicted ``exit_probability`` for each example."""
    return examples.select(
        "event_seq", "is_exit", model.probability().alias("exit_probability")
    )
