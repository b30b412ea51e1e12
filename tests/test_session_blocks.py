"""Requests are matched to sessions within tasks; block partitioning and the join fallback must not affect results."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from clicktrail.models import similar_sessions
from clicktrail.operators import session_blocks
from clicktrail.sources.tables import literal_table
from tests.support import physical_plan, rows


def reference_votes(history, seeds, recent, similar, top_n):
    seeds, history = set(seeds or ()) - {None}, sorted(
        history, key=lambda session: (-session[1], session[0])
    )
    posting_lists = (
        [idx for idx, (*_, items) in enumerate(history) if seed in items][:recent]
        for seed in seeds
    )
    candidates = [set(history[idx][2]) for idx in sorted(set().union(*posting_lists))]
    scores = Counter()
    for items in sorted(
        candidates, key=lambda items: -Fraction(len(items & seeds) ** 2, len(items))
    )[:similar]:
        scores.update(
            dict.fromkeys(
                items - seeds, len(items & seeds) / math.sqrt(len(items) * len(seeds))
            )
        )
    return sorted(
        scores.items(), key=lambda item_score: (-round(item_score[1], 9), item_score[0])
    )[:top_n]


@pytest.mark.parametrize("max_narrow", [100, 10])
def test_similar_sessions_are_scored_in_blocks_unless_one_exceeds_max_narrow(
    spark, monkeypatch, max_narrow
):
    monkeypatch.setattr(session_blocks, "BLOCK_VOLUME", 600)
    rng = random.Random(0)
    sizes = [2, 3, 5] * 30 + [12]
    history = [
        (n % 7 - 3, n // 7 - 4, rng.sample(range(-5, 35), size))
        for n, size in enumerate(sizes)
    ]
    queries = [
        None,
        [],
        [None],
        [99],
        [3, 3, None, 99],
        *(rng.sample(range(-5, 35), n) for n in [1, 2, 4] * 12 + [40]),
    ]
    actual = similar_sessions.by_similar_sessions(
        literal_table(
            spark,
            [*enumerate(queries), (None, [1])],
            "query_id long, item_ids array<long>",
        ),
        literal_table(
            spark, history, "user_id long, start_ts long, item_ids array<long>"
        ),
        recent=5,
        similar=4,
        max_narrow=max_narrow,
    )
    assert bool(re.search(r"hashpartitioning\(query_id", physical_plan(actual))) == (
        max_narrow < 12
    )
    assert rows(actual) == [
        (query_id, rank, item, pytest.approx(score))
        for query_id, seeds in enumerate(queries)
        for rank, (item, score) in enumerate(
            reference_votes(history, seeds, 5, 4, 5), start=1
        )
    ]
