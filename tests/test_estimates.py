"""Compare approximate results with exact values, and evaluate trained models on held-out data."""

import numpy as np
import pytest
from clicktrail.plans import inputs_sql as sql
from clicktrail.plans import live, reports
from clicktrail.sources.tables import read_table
from tests.support import physical_plan, find_slow_operators, connect_duckdb


@pytest.fixture
def run(spark, data_dir, written_plans):
    """Provide a query runner that returns a function for evaluating SQL over ``result`` and the input tables."""

    def run_query(query):
        connection = connect_duckdb(f"{data_dir}/sf0.01")
        result = query(spark, f"{data_dir}/sf0.01")
        assert find_slow_operators([*written_plans, physical_plan(result)]) == []
        connection.register("arrow_result", result.toArrow())
        connection.execute("CREATE TABLE result AS SELECT * FROM arrow_result")
        return lambda statement: connection.sql(statement).fetchall()

    return run_query


def test_audience_sizes(run):
    errors = run(reports.approx_audience_sizes)(
        f"""
        WITH {sql.CATALOG},
        dated AS (
            SELECT user_id, category, {sql.utc_date("unix_ts")} AS day
            FROM visits JOIN catalog USING (item_id) WHERE {sql.IS_COMPLETE_VISIT} AND category IS NOT NULL),
        periods AS (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                unnest([day, date_trunc('week', day)::DATE, NULL]) AS period_start
            FROM dated),
        sizes AS (
            SELECT grain, period_start, category, count(DISTINCT user_id) AS users FROM periods GROUP BY ALL
            UNION ALL BY NAME SELECT * FROM result)
        SELECT abs(sum(approx_users) / sum(users) - 1) FROM sizes GROUP BY grain, period_start, category"""
    )
    assert max(error for (error,) in errors) <= 0.05


def test_session_quantiles(run):
    rank_bounds = run(reports.approx_session_quantiles)(f"""
        WITH {sql.CLEAN}, {sql.sessions()},
        measured AS (
            SELECT country, unnest(['length', 'seconds']) AS metric, unnest([n_visits, end_ts - start_ts]) AS value
            FROM sessions LEFT JOIN directory USING (user_id))
        SELECT pct, 100 * avg((value < estimate)::INT), 100 * avg((value <= estimate)::INT)
        FROM measured m LEFT JOIN result r ON m.metric = r.metric AND m.country IS NOT DISTINCT FROM r.country
        GROUP BY m.country, m.metric, pct""")
    assert all(
        lower < upper and lower <= pct + 1 and upper >= pct - 1
        for pct, lower, upper in rank_bounds
    )


def test_heavy_hitters(run):
    run_sql = run(reports.approx_heavy_hitters)
    for kind in ("user", "item"):
        assert run_sql(
            f"SELECT key_id, approx_visits FROM result WHERE kind = '{kind}' ORDER BY 1"
        ) == run_sql(
            f"""
            SELECT {kind}_id, count(*) FROM visits WHERE {kind}_id IS NOT NULL GROUP BY 1
            HAVING 200 * count(*) >= (SELECT count({kind}_id) FROM visits) ORDER BY 1"""
        )


def test_streaming_factors_cover_all_ids_and_score_visited_items_higher_for_new_users(
    run,
):
    run_sql = run(live.stream_factor_updates)
    for kind in ("user", "item"):
        expected_ids = run_sql(
            f"SELECT DISTINCT {kind}_id FROM visits WHERE {sql.IS_COMPLETE_VISIT} ORDER BY 1"
        )
        assert (
            run_sql(f"SELECT key_id FROM result WHERE kind = '{kind}' ORDER BY 1")
            == expected_ids
        )
    [(avg_visited_score, avg_overall_score)] = run_sql(
        """
        WITH scores AS (
            SELECT u.key_id AS user_id, i.key_id AS item_id, list_dot_product(u.factors, i.factors) AS score
            FROM result u, result i WHERE u.kind = 'user' AND u.origin = 'new' AND i.kind = 'item')
        SELECT (SELECT avg(score) FROM scores SEMI JOIN visits USING (user_id, item_id)), avg(score) FROM scores"""
    )
    assert avg_visited_score > avg_overall_score + 0.3
