"""Wide-basket search must match a brute-force comparison of all pairs."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.baskets import split_baskets
from clicktrail.operators.membership import WORD_BITS, WideBasketIndex
from clicktrail.operators.overlaps import nearest, compute_overlaps
from clicktrail.operators.rules import mine_covisit_rules
from clicktrail.operators.sessions import clean_visits
from clicktrail.session import configured
from clicktrail.sources.scratch import materialize
from clicktrail.sources.tables import literal_table
from tests.support import collect_ranked, rows, sessions_table


def random_baskets(seed, weighted):
    """Generate many short baskets over 60 items and five long ones over 300, two of which have the same items."""
    rng = random.Random(seed)
    short = [rng.sample(range(60), rng.randint(1, 8)) for _ in range(60)]
    long = [rng.sample(range(300), size) for size in (290, 150, 140, 20)]
    weights = (0.1, 0.3, 1.0, 7.5) if weighted else (1,)
    return [
        {item: rng.choice(weights) for item in items}
        for items in (*short, *long, long[-1])
    ]


def members_table(spark, baskets, weighted):
    records = [
        (idx, item, weight)
        for idx, basket in enumerate(baskets)
        for item, weight in basket.items()
    ]
    members = literal_table(spark, records, "basket long, item_id long, weight double")
    return members if weighted else members.drop("weight")


def brute_force_similarities(baskets):
    """Return the dot product and cosine similarity of every ordered pair of distinct co-occurring items."""
    dots = Counter()
    for basket in baskets:
        dots.update({(a, b): basket[a] * basket[b] for a in basket for b in basket})
    return {
        (a, b): (dot, math.sqrt(dot * dot / (dots[a, a] * dots[b, b])))
        for (a, b), dot in dots.items()
        if a != b
    }


def top_k_neighbors(pairs, k):
    candidates = {}
    for (item, neighbor), (_, cosine) in pairs.items():
        candidates.setdefault(item, []).append((-round(cosine, 12), neighbor))
    return {
        item: [neighbor for _, neighbor in sorted(neighbors)[:k]]
        for item, neighbors in candidates.items()
    }


def assert_nearest_neighbors(actual, baskets, k):
    actual = materialize(actual)
    pairs = brute_force_similarities(baskets)
    assert collect_ranked(
        actual, "neighbor_id", "item_id", "neighbor_rank"
    ) == top_k_neighbors(pairs, k)
    for item, neighbor, *values in rows(
        actual, "item_id", "neighbor_id", "dot", "similarity"
    ):
        assert values == pytest.approx(pairs[item, neighbor])


@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize(
    "max_narrow, k, block_size, max_chunk",
    [
        (1000, 3, 500, 64),
        (10, 3, 500, 64),
        (10, 3, 16, 64),
        (2, 12, 40, 64),
        (6, 3, 145, 3),
    ],
)
def test_nearest_neighbors_match_brute_force(
    spark, weighted, max_narrow, k, block_size, max_chunk
):
    baskets = random_baskets(max_narrow, weighted)
    split = split_baskets(
        members_table(spark, baskets, weighted), max_narrow, max_chunk
    )
    assert_nearest_neighbors(
        nearest(split, k, 12 if weighted else None, block_size), baskets, k
    )


def baskets_with_crawlers(weighted):
    """Generate 300 wide baskets that all contain item 0, followed by narrow baskets of correlated items."""
    rng = random.Random(0)
    wide = [[0, *rng.sample(range(1, 900), rng.randint(11, 14))] for _ in range(300)]
    narrow = [
        [*rng.sample(range(start, start + 6), 4), rng.randrange(900)]
        for start in range(0, 900, 6)
    ] * 6
    narrow += [rng.sample(range(900), 8) for _ in range(300)]
    return [
        {item: rng.choice((0.5, 1.0, 1.5) if weighted else (1,)) for item in items}
        for items in wide + narrow
    ]


@pytest.mark.parametrize("weighted", [False, True])
def test_many_crawlers_keep_row_width_bounded_and_join_few_pairs(
    spark, monkeypatch, weighted
):
    baskets = baskets_with_crawlers(weighted)
    joined_counts = []
    with_wide_dot = WideBasketIndex.with_wide_dot

    def spy_with_wide_dot(index, pairs, **options):
        joined_counts.append(pairs.count())
        return with_wide_dot(index, pairs, **options)

    monkeypatch.setattr(WideBasketIndex, "with_wide_dot", spy_with_wide_dot)
    split = split_baskets(members_table(spark, baskets, weighted), max_narrow=10)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert_nearest_neighbors(
            nearest(split, 3, 12 if weighted else None), baskets, 3
        )

    hot_item_bit_sets = split.wide.bit_sets.filter("item_id = 0")
    assert hot_item_bit_sets.count() == math.ceil(300 / WORD_BITS)
    assert not weighted or rows(
        split.wide.bit_sets.select(F.array_size("weights")).distinct()
    ) == [(WORD_BITS,)]
    assert (
        0 < sum(joined_counts) < 0.2 * len(brute_force_similarities(baskets[300:])) / 2
    )


def test_full_chunk_of_weighted_crawlers_skips_pair_join(spark, monkeypatch):
    baskets = baskets_with_crawlers(weighted=True)[300 - WORD_BITS :]
    monkeypatch.delattr(WideBasketIndex, "with_wide_dot")
    split = split_baskets(members_table(spark, baskets, weighted=True), max_narrow=10)
    assert split.wide.n_baskets == WORD_BITS
    assert_nearest_neighbors(nearest(split, 3, 12), baskets, 3)


def test_falls_back_to_pair_enumeration_when_search_costs_more(spark):
    members = spark.range(1600).selectExpr("id div 4 AS basket", "id % 7 AS item_id")
    split = split_baskets(members, max_narrow=3)
    assert (split.wide.n_baskets, split.narrow().count()) == (
        4 * WORD_BITS,
        1600 - 4 * 4 * WORD_BITS,
    )
    assert split_baskets(members, max_narrow=3, strict=True).wide.n_baskets == 400


def test_single_crawler_skips_pair_join_and_searches_only_head(spark, monkeypatch):
    baskets = [
        *random_baskets(0, weighted=True)[:60],
        {item: 1 + item % 7 for item in range(300)},
    ]
    monkeypatch.delattr(WideBasketIndex, "with_wide_dot")
    monkeypatch.delattr(WideBasketIndex, "ordered")
    split = split_baskets(members_table(spark, baskets, weighted=True), max_narrow=10)
    assert_nearest_neighbors(nearest(split, 5, 12, block_size=20), baskets, 5)


@pytest.mark.parametrize(
    "min_dot, min_cosine", [(0, 0.0), (3, 0.0), (2, 0.5), (0, 0.9)]
)
def test_overlaps_above_threshold_match_brute_force(spark, min_dot, min_cosine):
    baskets = random_baskets(0, weighted=False)
    pairs = brute_force_similarities(baskets).items()
    expected = sorted(
        (a, b, dot)
        for (a, b), (dot, cos) in pairs
        if a < b and dot >= min_dot and cos >= min_cosine
    )
    actual = compute_overlaps(
        split_baskets(members_table(spark, baskets, False), max_narrow=10),
        min_dot,
        min_cosine,
    )
    assert rows(actual, "item_a", "item_b", "dot") == expected


def test_full_catalog_crawler_skips_pair_enumeration(spark):
    """All five billion pairs tie, and enumerating them would not finish in a reasonable time."""
    crawler_basket = spark.range(100_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item_id")
    )
    neighbors = nearest(split_baskets(crawler_basket), 2)
    assert rows(neighbors.groupBy("neighbor_id").count()) == [
        (0, 99_999),
        (1, 99_999),
        (2, 2),
    ]


def test_association_rules_do_not_truncate_long_sessions(spark):
    rng = random.Random(3)
    sessions = [
        rng.sample(range(14), size) for size in [2, 3, 4] * 15 + [9, 11, 12, 14]
    ]
    itemsets = (
        itertools.combinations(sorted(items), size)
        for items in sessions
        for size in (1, 2, 3)
    )
    support = Counter(itertools.chain.from_iterable(itemsets))
    expected = []
    for itemset, count in support.items():
        for consequent in itemset:
            antecedent = tuple(item for item in itemset if item != consequent)
            if antecedent and count >= 4 and 2 * count >= support[antecedent]:
                expected.append((",".join(map(str, antecedent)), consequent, count))

    actual = mine_covisit_rules(
        clean_visits(sessions_table(spark, sessions)), 4, 0.5, max_narrow=5
    )
    assert rows(actual, "antecedent", "consequent", "n_sessions") == sorted(expected)
