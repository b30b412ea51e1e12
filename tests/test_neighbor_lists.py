"""Ranked neighbor lists are processed within their existing partitions, without an extra shuffle."""

from clicktrail.operators import similarity
from clicktrail.sources.tables import literal_table
from tests.support import collect_ranked, rows


def shuffle_depth_after_pairing(df):
    """Return the maximum number of shuffles between pair generation (``MapInArrow``) and the output of ``df``."""

    def get_shuffle_depths(plan):
        if plan.nodeName() == "MapInArrow":
            return [0]
        children = (plan.children().apply(i) for i in range(plan.children().size()))
        return [
            depth + (plan.nodeName() == "Exchange")
            for child in children
            for depth in get_shuffle_depths(child)
        ]

    return max(
        get_shuffle_depths(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_neighbor_lists_are_padded_without_extra_shuffle(spark):
    entries = [(0, 1, 2.0), (0, 7, 3.0), (0, 2, 0.0), (1, 9, 1.0)]
    padded = similarity.padded_neighbors(
        literal_table(spark, entries, "user_id long, item_id long, weight double"), 3
    )
    assert shuffle_depth_after_pairing(padded) == 1
    neighbor_lists = collect_ranked(padded, "neighbor_id", "item_id", "neighbor_rank")
    assert neighbor_lists == {1: [1, 7, 2], 2: [1, 2, 7], 7: [1, 7, 2], 9: [9, 1, 2]}
