"""Pairs are aggregated within tasks; block partitioning and hot-item handling must not affect the results."""

import numpy as np
import pyarrow as pa
import pytest

from clicktrail.operators import baskets as basket_limits
from clicktrail.operators import pair_blocks
from clicktrail.operators.baskets import split_baskets
from clicktrail.operators.blocks import min_block_count, serialize_table, unpacked
from clicktrail.operators.overlaps import compute_narrow_overlaps, nearest
from tests.support import physical_plan, rows
from tests.test_overlaps import assert_nearest_neighbors, members_table, random_baskets


def test_pairs_are_not_shuffled(spark):
    split = split_baskets(
        members_table(spark, random_baskets(0, weighted=False), weighted=False)
    )
    assert "hashpartitioning(item_a" not in physical_plan(
        nearest(split, 3)
    ) + physical_plan(compute_narrow_overlaps(split))


@pytest.mark.parametrize("weighted", [False, True])
def test_hot_items_and_small_blocks_do_not_change_neighbors(
    spark, monkeypatch, weighted
):
    monkeypatch.setattr(basket_limits, "HOT_BASKETS", 7)
    monkeypatch.setattr(pair_blocks, "BLOCK_MEMBERS", 500)
    baskets = random_baskets(2, weighted)
    split = split_baskets(members_table(spark, baskets, weighted), max_narrow=200)
    assert split.hot.count() > 3
    assert_nearest_neighbors(nearest(split, 4, 12 if weighted else None), baskets, 4)


def test_block_count_scales_with_data_volume():
    assert min_block_count([], 100, 4) == min_block_count([(50, 100)], 100, 4) == 4
    assert [min_block_count([(1, volume)], 100, 1) for volume in (950, 9950)] == [
        10,
        100,
    ]


def shuffle_bytes_per_pair(one_way, **options):
    """Return shuffle bytes per member pair for 3,000 weighted baskets of size 20, with 5,000 items and 40 blocks."""
    rng = np.random.default_rng(0)
    items = np.concatenate([rng.choice(5000, 20, replace=False) for _ in range(3000)])
    members = {
        "basket": np.arange(len(items)) // 20,
        "item_id": rng.integers(1 << 62, size=5000)[items],
        "mass": rng.random(5000)[items],
        "weight": rng.integers(1, 50, len(items)) / 10,
        "block": (items % 40).astype(np.int64),
    }
    payloads = pair_blocks._pack_block_payloads(
        [pa.record_batch(members)], one_way, **options
    )
    return sum(payload.nbytes for payload in payloads) / 20 / len(items)


def test_item_metadata_is_stored_once_per_payload():
    assert shuffle_bytes_per_pair(one_way=False) < 5


def test_one_way_pairs_shuffle_only_part_of_each_basket():
    assert shuffle_bytes_per_pair(one_way=True) < 0.75 * shuffle_bytes_per_pair(
        one_way=False
    )


def test_ascending_ids_are_delta_encoded():
    ids = np.append(
        np.random.default_rng(0).integers(1, 200, 20_000).cumsum(),
        [2**63 - 1, -(2**63), 5],
    )
    table = pa.table(
        {
            "long": ids,
            "int": ids.astype(np.int32),
            "null": pa.nulls(len(ids), pa.int64()),
        }
    )
    table = table.append_column("text", [["a"] * len(ids)])
    payload = serialize_table(table, rising=table.column_names)
    assert unpacked(pa.scalar(payload)) == table
    assert len(payload) < 0.85 * len(serialize_table(table))


def test_block_receives_exact_masses_only_for_its_own_items():
    assert shuffle_bytes_per_pair(
        one_way=False, coarse=True
    ) < 0.85 * shuffle_bytes_per_pair(one_way=False)


def test_near_ties_within_block_are_resolved_with_exact_masses(spark):
    """Item 0 has the same overlap with every other item, and higher ids have slightly smaller masses."""
    baskets = [
        dict.fromkeys(range(41), 1.0),
        *({item: 1 - item / 1e6} for item in range(1, 41)),
    ]
    neighbors = nearest(split_baskets(members_table(spark, baskets, True)), 3, 12)
    assert rows(neighbors.filter("item_id = 0"), "neighbor_rank", "neighbor_id") == [
        (1, 40),
        (2, 39),
        (3, 38),
    ]
    assert_nearest_neighbors(neighbors, baskets, 3)


def test_single_basket_yields_no_extra_candidate_pairs(spark):
    split = split_baskets(members_table(spark, [dict.fromkeys(range(200), 0.3)], True))
    assert pair_blocks.compute_block_pairs(split, 3, 12).count() == 600


def test_rare_weights_do_not_widen_dictionary_codes():
    rng = np.random.default_rng(0)
    row_ids = np.arange(100_000)
    weights = np.where(
        row_ids % 50 == 0,
        rng.integers(600, size=len(row_ids)) / 7,
        rng.geometric(0.05, len(row_ids)),
    )
    members = {
        "basket": row_ids,
        "item_id": row_ids * 0,
        "mass": row_ids * 0.0,
        "weight": weights,
        "block": row_ids * 0,
    }
    [payload] = pair_blocks._pack_block_payloads(
        [pa.record_batch(members)], one_way=False
    )
    assert payload.nbytes / len(row_ids) < 0.9
    decoded = unpacked(payload["members"][0])
    assert (
        decoded["rare_weight"].fill_null(decoded["weight"]).to_pylist()
        == weights.tolist()
    )
