"""Compare every query that can be expressed in SQL against its reference SQL."""

import importlib
import importlib.util

import pytest

from clicktrail.cli import named_queries
from clicktrail.sources.scratch import materialize
from tests import awkward
from tests.support import assert_matches_sql, physical_plan, find_slow_operators


def _get_reference_sql(query):
    module = f"{query.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), query.__name__.upper(), None
    )


@pytest.fixture
def far_from_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.filterwarnings("ignore:.*have no .* column")
@pytest.mark.parametrize(
    "name",
    [name for name, query in named_queries().items() if _get_reference_sql(query)],
)
def test_query_matches_reference_sql(far_from_utc, awkward_dir, written_plans, name):
    query = named_queries()[name]
    result = query(far_from_utc, awkward_dir)
    assert find_slow_operators([*written_plans, physical_plan(result)]) == []
    assert_matches_sql(result, _get_reference_sql(query), awkward_dir)


def test_detects_slow_operator_upstream_of_materialized_table(spark, written_plans):
    materialized = materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert find_slow_operators(written_plans) and not find_slow_operators(
        [physical_plan(materialized)]
    )


@pytest.mark.parametrize(
    "name",
    ["recommend_hybrid_weighted"],
)
def test_query_matches_reference_sql_with_large_crawlers(
    spark, awkward_dir, tmp_path, name
):
    awkward.write_with_crawlers(awkward_dir, tmp_path, sizes=(2200, 1100, 1050))
    query = named_queries()[name]
    assert_matches_sql(query(spark, str(tmp_path)), _get_reference_sql(query), tmp_path)
