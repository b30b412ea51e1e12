"""Association rule mining over session items, with one or two items in the antecedent.

Itemsets are counted level by level, and only frequent ones are extended. MLlib's FP-growth cannot cap itemsets at
three items: ten sessions that each visit every item on a front page would make it enumerate all subsets of that page.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.text import join_ids
from clicktrail.operators.baskets import MAX_NARROW, split_baskets
from clicktrail.operators.overlaps import compute_overlaps, find_pair_occurrences
from clicktrail.operators.sessions import SESSION
from clicktrail.sources.scratch import materialize


def _find_frequent_itemsets(
    basket_items: DataFrame,
    frequent_items: DataFrame,
    min_sessions: int,
    max_narrow: int,
) -> DataFrame:
    """Return all frequent pairs and triples as sorted ``items`` with their support count, ``n_sessions``."""
    sessions = split_baskets(
        materialize(basket_items.join(frequent_items, "item_id", "left_semi")),
        max_narrow,
    )
    pairs = materialize(compute_overlaps(sessions, min_dot=min_sessions))

    # Build each triple from two frequent pairs in a session that share their rarer item, which minimizes fan-out.
    a_is_rarer = F.col("mass_a") <= F.col("mass_b")
    rarer_item = (
        F.when(a_is_rarer, F.col("item_a")).otherwise(F.col("item_b")).alias("rarer")
    )
    other_item = (
        F.when(a_is_rarer, F.col("item_b")).otherwise(F.col("item_a")).alias("partner")
    )
    occurrences = find_pair_occurrences(sessions, pairs).select(
        F.struct("basket.*", rarer_item).alias("basket"),
        F.struct(rarer_item, other_item).alias("item_id"),
    )
    triples = compute_overlaps(
        split_baskets(materialize(occurrences), max_narrow), min_dot=min_sessions
    )
    return (
        pairs.select(F.array("item_a", "item_b"), "dot")
        .union(
            triples.select(
                F.sort_array(
                    F.array("item_a.rarer", "item_a.partner", "item_b.partner")
                ),
                "dot",
            )
        )
        .toDF("items", "n_sessions")
    )


def mine_covisit_rules(
    visits: DataFrame,
    min_sessions: int = 10,
    min_confidence: float = 0.2,
    max_narrow: int = MAX_NARROW,
) -> DataFrame:
    """Mine ``antecedent`` -> ``consequent`` association rules from clean sessions, with confidence and lift."""
    basket_items = materialize(
        visits.select(F.struct(*SESSION).alias("basket"), "item_id")
    )
    frequent_items = basket_items.groupBy("item_id").agg(
        F.count("*").alias("n_sessions")
    )
    frequent_items = materialize(
        frequent_items.filter(F.col("n_sessions") >= min_sessions)
    )
    itemsets = materialize(
        _find_frequent_itemsets(basket_items, frequent_items, min_sessions, max_narrow)
    )
    antecedents = itemsets.union(
        frequent_items.select(F.array("item_id"), "n_sessions")
    ).toDF("given", "n_given")
    total_sessions = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("n_sessions") / F.col("n_given")
    return (
        itemsets.withColumn("consequent", F.explode("items"))
        .withColumn("given", F.array_remove("items", F.col("consequent")))
        .join(antecedents, "given")
        .filter(confidence >= min_confidence)
        .join(frequent_items.toDF("consequent", "n_consequent"), "consequent")
        .select(
            join_ids("given").alias("antecedent"),
            "consequent",
            "n_sessions",
            confidence.alias("confidence"),
            (confidence * total_sessions / F.col("n_consequent")).alias("lift"),
        )
    )
