import itertools
import math
import random
from collections import Counter

import pytest

from clicktrail.operators import lookalikes
from clicktrail.operators.similarity import build_binary_matrix
from tests.support import rows, sessions_table


@pytest.mark.parametrize("stretch_items, hot_baskets", [(64, 1000), (2, 12)])
def test_items_are_paired_with_rarest_and_nearby_items_once_per_user(
    spark, monkeypatch, stretch_items, hot_baskets
):
    monkeypatch.setattr(lookalikes, "_STRETCH_ITEMS", stretch_items)
    monkeypatch.setattr(lookalikes, "HOT_BASKETS", hot_baskets)
    rng = random.Random(0)
    baskets = [
        *(rng.sample(range(25), rng.randint(1, 14)) for _ in range(40)),
        list(range(150)),
    ]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter()
    for items in baskets:
        by_rarity = enumerate(
            sorted(items, key=lambda item: (item_counts[item], item)), start=1
        )
        for (rank_a, a), (rank_b, b) in itertools.combinations(by_rarity, 2):
            pair_counts.update(
                [(a, b), (b, a)] if rank_a <= 3 or rank_b - rank_a <= 2 else []
            )
    ranked = sorted(
        (a, -math.sqrt(n * n / (item_counts[a] * item_counts[b])), b, n)
        for (a, b), n in pair_counts.items()
    )
    top_k = (
        row
        for _, group in itertools.groupby(ranked, lambda row: row[0])
        for row in list(group)[:5]
    )

    user_items = lookalikes._rank_by_rarity(
        build_binary_matrix(sessions_table(spark, baskets))
    )
    actual = lookalikes._find_candidate_items(user_items, k=5, rarest=3, nearby=2)
    assert rows(actual, "item_id", "neighbor_id", "dot") == sorted(
        (a, b, n) for a, _, b, n in top_k
    )
