import random

import pytest

from clicktrail import InputError
from clicktrail.models.attribute import AttributeModel
from clicktrail.models.hybrid import HybridMatrices, HybridModel
from clicktrail.models.neighborhood import recommend_by_next_item
from clicktrail.models.popularity import fill_with_popular, recommend_popular
from clicktrail.models.similar_sessions import by_similar_sessions
from clicktrail.operators.evaluation import (
    hit_rate,
    holdout_cases,
    parse_sessions,
    score_cases,
)
from clicktrail.operators.label_search import ITEMS_PER_PAGE
from clicktrail.operators.labels import session_label_counts, with_probabilities
from clicktrail.operators.sessions import clean_visits, session_sequences
from clicktrail.operators.similarity import (
    item_similarity,
    padded_neighbors,
    build_weighted_matrix,
    build_binary_matrix,
)
from clicktrail.sources.tables import literal_table
from tests.support import (
    collect_ranked,
    requests_table,
    rows,
    sessions_table,
    visits_table,
)

SEEDS = [[1], [4], [6], [1, 3], [3, 1], [1, 1, 3], [99], [], None, [None]]
EXPECTED_HYBRID_RECOMMENDATIONS = {
    0: [2, 5, 3, 4],
    1: [99, 3, 1, 2],
    3: [2, 5, 4, 99],
    4: [5, 99, 2, 4],
    5: [2, 5, 4, 99],
}


@pytest.fixture(scope="module")
def attribute_model(site):
    return AttributeModel.train(site.clean, site.catalog)


def test_same_value_in_different_attributes_maps_to_one_label(attribute_model):
    counts = {
        "blonde": 3,
        "blue": 4,
        "brown": 10,
        "dance": 4,
        "dj": 5,
        "flirt": 2,
        "green": 2,
        "red": 3,
    }
    assert rows(attribute_model.combined) == [
        (label, label, n) for label, n in counts.items()
    ]


def test_saved_attribute_model_serves_recommendations(spark, attribute_model, folder):
    attribute_model.save(folder)
    actual = AttributeModel.load(spark, folder).recommend(requests_table(spark, SEEDS))
    assert list(collect_ranked(actual).values()) == [
        [5, 2, 4, 3, 6],
        [1, 2, 6, 3, 5],
        [3, 2, 4, 5, 1],
        *[[5, 2, 4, 6]] * 3,
    ]
    assert collect_ranked(actual, "score") == {
        0: [2, 1, 1, 0, 0],
        1: [2, 2, 1, 0, 0],
        2: [1, 1, 1, 0, 0],
        3: [3, 2, 1, 1],
        4: [3, 2, 1, 1],
        5: [5, 3, 2, 1],
    }


def test_saved_attribute_model_serves_any_top_n_without_writing(
    spark, folder, written_plans
):
    catalog = spark.range(1500).selectExpr(
        "id AS item_id", "if(id < 700, 'dj', 'dance') AS category"
    )
    AttributeModel.train(catalog.selectExpr("1L AS user_id", "item_id"), catalog).save(
        folder
    )
    written_plans.clear()
    model = AttributeModel.load(spark, folder)
    requests = requests_table(spark, [[0], list(range(650)), [0, 1499]])
    assert collect_ranked(model.recommend(requests, 2)) == {
        0: [1, 2],
        1: [650, 651],
        2: [700, 701],
    }
    expected = {
        0: range(1, 901),
        1: range(650, 1500),
        2: [*range(700, 1499), *range(1, 102)],
    }
    assert collect_ranked(model.recommend(requests, 900)) == {
        query: list(items) for query, items in expected.items()
    }
    assert written_plans == []
    assert rows(model.index.label_pages.selectExpr("max(size(shortlist))")) == [
        (ITEMS_PER_PAGE,)
    ]


def test_unsaved_model_builds_index_once(spark, site, written_plans):
    model = AttributeModel.train(site.clean, site.catalog)
    requests = requests_table(spark, SEEDS)
    first_result = rows(model.recommend(requests))
    written_plans.clear()
    assert rows(model.recommend(requests)) == first_result and written_plans == []


@pytest.mark.parametrize("width, n_labels", [(1, 3), (2, 40), (4, 6)])
def test_label_search_matches_brute_force_scoring(spark, width, n_labels):
    rng = random.Random(width)
    vocabulary = [None, *(f"v{i}" for i in range(n_labels))]
    labels = {item: rng.choices(vocabulary, k=width) for item in range(150)}
    schema = ", ".join(["item_id long", *(f"trait_{i} string" for i in range(width))])
    catalog = literal_table(
        spark, [(item, *values) for item, values in labels.items()], schema
    )
    seed_lists = [rng.choices(range(150), k=size) for size in (1, 1, 2, 3, 5, 20, 400)]

    def rank_brute_force(seeds):
        seed_labels = [label for seed in seeds for label in labels[seed]]
        candidates = {
            item: set(values) - {None}
            for item, values in labels.items()
            if item not in seeds
        }
        ranked = sorted(
            (-sum(map(seed_labels.count, values)), min(values), item)
            for item, values in candidates.items()
            if values
        )
        return [item for _, _, item in ranked[:7]]

    model = AttributeModel.train(sessions_table(spark, [labels]), catalog)
    assert collect_ranked(
        model.recommend(requests_table(spark, seed_lists), 7)
    ) == dict(enumerate(map(rank_brute_force, seed_lists)))


def test_falls_back_to_lower_ranked_items_when_seeds_cover_top_candidates(spark):
    catalog = spark.range(1500).selectExpr("id AS item_id", "'dj' AS category")
    visits = catalog.selectExpr("1L AS user_id", "item_id")
    users = literal_table(spark, [(1, "Peru")], "user_id long, country string")
    transitions = catalog.selectExpr("0L AS item_id", "item_id AS next_id", "1 AS n")
    requests = requests_table(spark, [[0], list(range(1200)), [0] * 2000]).selectExpr(
        "*", "1L AS user_id"
    )
    attribute_recs = AttributeModel.train(visits, catalog).recommend(requests, 2)

    expected = {0: [1, 2], 1: [1200, 1201], 2: [1, 2]}
    assert collect_ranked(attribute_recs) == expected
    assert dict(rows(recommend_popular(requests, visits, 2))) == expected
    assert (
        collect_ranked(recommend_by_next_item(requests, transitions, catalog, 2))
        == expected
    )
    assert (
        collect_ranked(
            fill_with_popular(
                requests, attribute_recs.limit(0), visits, catalog, users, 2
            )
        )
        == expected
    )


def test_attribute_model_supports_non_diagonal_matrices(spark, site):
    model = AttributeModel(
        with_probabilities(session_label_counts(site.clean, site.catalog)), site.catalog
    )
    requests = requests_table(spark, [[1]])
    candidates = literal_table(
        spark, [(0, item) for item in range(2, 7)], "query_id long, item_id long"
    )
    scores = dict(rows(model.score(requests, candidates), "item_id", "score"))
    assert sum(
        weight for (weight,) in rows(model.profiles(requests), "weight")
    ) == pytest.approx(3)
    assert (
        collect_ranked(model.recommend(requests, 2))[0]
        == sorted(scores, key=scores.get, reverse=True)[:2]
    )


def test_weights_are_averaged_and_default_to_one(spark):
    visits = visits_table(
        spark, [(1, 1, 0, 1.0), (1, 1, 99_999, 3.0), (1, 2, 1, -1.0), (1, 3, 2, 0.0)]
    )
    assert rows(build_weighted_matrix(visits)) == [(1, 1, 2.0), (1, 3, 0.0)]
    assert (
        rows(build_weighted_matrix(visits.drop("interaction")), "weight")
        == [(1.0,)] * 3
    )


def test_similarity_is_invariant_to_weight_scale(spark):
    entries = [(1, 1, 3.0), (1, 2, 1.0), (2, 1, 4.0), (2, 3, 0.0)]
    for scale in (1e-120, 1.0, 1e120):
        visits = visits_table(
            spark, [(user, item, 0, weight * scale) for user, item, weight in entries]
        )
        similarity = {
            (a, b): cosine
            for a, b, cosine in rows(item_similarity(build_weighted_matrix(visits)))
        }
        assert similarity == pytest.approx(
            {(1, 1): 1.0, (1, 2): 0.6, (2, 1): 0.6, (2, 2): 1.0}
        )


def test_padded_neighbors_include_self_and_zero_similarity_items(site):
    item_1_neighbors = padded_neighbors(build_binary_matrix(site.clean), 6).filter(
        "item_id = 1"
    )
    _, _, neighbors, similarities = zip(*rows(item_1_neighbors))
    assert neighbors == (1, 2, 5, 3, 4, 99)
    assert similarities == pytest.approx(
        (1, 0.816497, 0.577350, 0.408248, 0.408248, 0), abs=1e-6
    )


def test_saved_hybrid_model_serves_recommendations(spark, site, folder):
    HybridModel.train(site.clean, site.catalog, 5).save(folder)
    assert (
        collect_ranked(
            HybridModel.load(spark, folder).recommend(requests_table(spark, SEEDS), 5)
        )
        == EXPECTED_HYBRID_RECOMMENDATIONS
    )
    with pytest.raises(InputError, match="lists of 5 items"):
        HybridModel.load(spark, folder).recommend(requests_table(spark, SEEDS), 6)


def test_saved_matrices_reproduce_hybrid_model(spark, site, folder):
    HybridMatrices.train(site.clean, site.catalog, folder)
    matrices = HybridMatrices.load(spark, folder)
    shapes = [
        ("combined_labels", 8, 8, 8),
        ("item_similarity", 6, 6, 26),
        ("user_item", 4, 6, 11),
    ]
    assert rows(matrices.summary()) == shapes
    assert matrices.similarity.pairs.count() == (26 - 6) / 2
    assert (
        collect_ranked(matrices.model(5).recommend(requests_table(spark, SEEDS), 5))
        == EXPECTED_HYBRID_RECOMMENDATIONS
    )


@pytest.mark.parametrize("top_n, attribute_hits, hybrid_hits", [(2, 1, 3), (5, 4, 5)])
def test_hit_rates(site, attribute_model, top_n, attribute_hits, hybrid_hits):
    cases = holdout_cases(session_sequences(site.clean))
    hybrid_model = HybridModel.train(site.clean, site.catalog, top_n)
    for model, hits in ((attribute_model, attribute_hits), (hybrid_model, hybrid_hits)):
        assert rows(hit_rate(score_cases(cases, model.answer(cases, top_n)))) == [
            (hits, 5, hits / 5)
        ]


@pytest.mark.parametrize(
    "lists, expected", [(["1,2,1"], (0, 1, 0.0)), (["", "5", None], (0, 0, None))]
)
def test_hit_rate_counts_seen_target_as_miss_and_skips_short_sessions(
    spark, attribute_model, lists, expected
):
    schema = "session_id string, user_id string, session_items string"
    cases = holdout_cases(
        parse_sessions(
            literal_table(spark, [("0", "1", items) for items in lists], schema)
        )
    )
    assert rows(hit_rate(score_cases(cases, attribute_model.answer(cases)))) == [
        expected
    ]


def test_long_session_lookup_matches_full_expansion(spark):
    rng = random.Random(5)
    sessions = [rng.sample(range(80), size) for size in [2, 3, 4] * 12 + [40, 60, 80]]
    sequences = session_sequences(clean_visits(sessions_table(spark, sessions)))
    requests = requests_table(
        spark, [[0, 1, 2], *(rng.sample(range(80), size) for size in [1, 2, 5] * 10)]
    )
    expected, actual = (
        by_similar_sessions(requests, sequences, similar=4, max_narrow=limit)
        for limit in (100, 10)
    )
    assert collect_ranked(actual) == collect_ranked(expected)
