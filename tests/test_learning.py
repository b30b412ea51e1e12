"""Check trained models on small datasets against brute-force results and for data leakage."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.models import exits
from clicktrail.models.attribute_weights import (
    attribute_odds_ratios,
    fit_grouped_logistic,
)
from clicktrail.models.logistic import LogisticModel
from clicktrail.models.reranker import Reranker
from clicktrail.models.tastes import predict_categories
from clicktrail.operators.lookalikes import (
    find_candidate_user_pairs,
    find_similar_users,
)
from clicktrail.operators.sessions import clean_visits, transition_counts
from clicktrail.operators.similarity import build_binary_matrix
from tests.support import items_table, requests_table, rows, sessions_table


def test_attribute_weights_maximize_likelihood_over_all_pairs(spark):
    rng = random.Random(6)
    labels = {
        item: [rng.choice(["a", "b", "c", None]) for _ in range(3)]
        for item in range(30)
    }
    sessions = [rng.sample(range(32), 4) for _ in range(60)]
    catalog = items_table(spark, [(item, *values) for item, values in labels.items()])
    odds_ratios = attribute_odds_ratios(
        transition_counts(clean_visits(sessions_table(spark, sessions))), catalog
    )

    coefficients = np.log([row["odds_ratio"] for row in odds_ratios.collect()])
    gradient = np.zeros(4)
    for item, next_item in itertools.chain.from_iterable(
        map(itertools.pairwise, sessions)
    ):
        for candidate in (
            set(labels) - {item} if item in labels and next_item in labels else ()
        ):
            features = np.array(
                [
                    1,
                    *(
                        a is not None and a == b
                        for a, b in zip(labels[item], labels[candidate])
                    ),
                ]
            )
            gradient += features * (
                (candidate == next_item) - 1 / (1 + np.exp(-features @ coefficients))
            )
    assert gradient == pytest.approx(0, abs=1e-7)


@pytest.mark.parametrize(
    "successes, trials, fits",
    [
        ([1, 2, 3, 4], [9, 9, 9, 9], True),
        ([0, 2, 3, 0], [9, 9, 9, 9], True),
        ([1, 0, 3, 0], [9, 9, 9, 9], False),
        ([0, 2, 3, 9], [9, 9, 9, 9], False),
        ([1, 0, 0, 4], [9, 0, 0, 9], False),
        ([0, 0, 0, 0], [0, 0, 0, 0], False),
    ],
)
def test_logistic_fit_returns_none_on_separation_or_collinearity(
    successes, trials, fits
):
    design = np.array([[1, 0, 0], [1, 1, 0], [1, 0, 1], [1, 1, 1]], float)
    assert (
        fit_grouped_logistic(design, np.array(successes), np.array(trials)) is not None
    ) == fits


def test_exit_features_do_not_leak_future_events(site):
    def collect_features(visits):
        return rows(exits.build_exit_examples(visits), "event_seq", *exits.FEATURES)

    for cutoff in (2, 6):
        assert (
            collect_features(site.visits.filter(F.col("event_seq") <= cutoff))
            == collect_features(site.visits)[:cutoff]
        )


def test_logistic_model_round_trips_through_save_and_load(spark, folder):
    examples = spark.range(200).selectExpr(
        "id % 10 AS level", "1 AS constant", "id % 10 + id % 7 > 8 AS chosen"
    )
    model = LogisticModel.fit(examples, ["level", "constant"], "chosen")
    model.save(spark, folder)
    assert model.weights["level"] > 0.5 and LogisticModel.load(spark, folder) == model


def test_saved_reranker_ranks_hybrid_candidates(spark, site, folder):
    Reranker.train(site.clean, site.catalog, n_neighbors=5).save(folder)
    recommendations = Reranker.load(spark, folder).answer(
        requests_table(spark, [[1], [1, 3, 99], [6], None])
    )
    assert [sorted(items) for _, items in rows(recommendations)] == [
        [2, 3, 4, 5],
        [2, 4, 5, 99],
    ]


def test_category_prediction_does_not_leak_target_label(spark):
    clean = clean_visits(sessions_table(spark, [[1, 2], [3, 4], [5, 6]]))

    def predict(item_1_category, item_5_category):
        categories = {1: item_1_category, 2: "b", 3: "c", 4: "c", 5: item_5_category}
        catalog = items_table(
            spark,
            [(item, category, None, None) for item, category in categories.items()],
        )
        return dict(
            rows(predict_categories(clean, catalog), "item_id", "predicted_category")
        )

    assert {predict(own_category, "a")[1] for own_category in ("a", None)} == {"b"}
    assert {predict("b", own_category)[5] for own_category in ("b", "c", None)} == {"b"}


@pytest.mark.parametrize("min_jaccard", [0.5, 0.8])
def test_similar_users_match_brute_force_when_every_item_is_popular(spark, min_jaccard):
    rng = random.Random(7)
    baskets = [set(rng.sample(range(12), rng.randint(4, 9))) for _ in range(700)]
    baskets += [
        set(rng.sample(range(size + size // 4), size)) for size in range(15, 80)
    ]
    expected = [
        (a, b, len(items_a & items_b))
        for (a, items_a), (b, items_b) in itertools.combinations(enumerate(baskets), 2)
        if min(len(items_a), len(items_b)) >= 5
        and len(items_a & items_b) / len(items_a | items_b) >= min_jaccard
    ]
    assert (
        rows(
            find_similar_users(
                build_binary_matrix(sessions_table(spark, baskets)), min_jaccard
            ).drop("jaccard")
        )
        == expected
    )


def test_candidate_pairs_are_pruned_when_many_users_share_popular_items(spark):
    rng = random.Random(8)
    user_items = build_binary_matrix(
        sessions_table(spark, [rng.sample(range(60), 6) for _ in range(3000)])
    )
    candidates = find_candidate_user_pairs(
        user_items.withColumn("size", F.lit(6)), min_jaccard=0.5, min_items=5
    )
    assert candidates.count() < 0.04 * 3000 * 2999 / 2
