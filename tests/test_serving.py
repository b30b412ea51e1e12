"""A stored model serves multiple top-N sizes with a single scan."""

import pytest

from clicktrail.errors import InputError
from clicktrail.jobs.recommending import serve_stored_model
from clicktrail.models.hybrid import HybridModel
from clicktrail.sources.tables import literal_table
from tests.support import physical_plan, requests_table, rows


def test_serves_all_top_n_sizes_with_single_scan(spark, folder):
    neighbor_lists = [(1, [1, 2, 5, 6]), (2, [2, 7, 1, 8])]
    HybridModel(
        literal_table(spark, neighbor_lists, "item_id long, neighbor_ids array<long>"),
        4,
    ).save(folder)
    requests = requests_table(spark, [[1, None, 2, 7], [9], None])
    recommendations = serve_stored_model(folder, requests, (2, 4, 3))
    empty_results = [
        (query_id, top_n, []) for query_id in (1, 2) for top_n in (2, 3, 4)
    ]
    assert physical_plan(recommendations).count("FileScan") == 1
    assert rows(recommendations) == [
        (0, 2, [7]),
        (0, 3, [5, 7]),
        (0, 4, [5, 6, 7, 8]),
        *empty_results,
    ]
    with pytest.raises(InputError, match="top_n=5"):
        serve_stored_model(folder, requests, (5, 2))
