"""Test helpers for building small DataFrames and comparing results."""

import pathlib
import re

import duckdb
import numpy as np
import pyarrow as pa

from clicktrail.sources.tables import literal_table


def visits_table(spark, visits):
    """Build a visits DataFrame from ``(user_id, item_id, unix_ts[, interaction])`` tuples given in log order."""
    weighted = any(len(visit) == 4 for visit in visits)
    schema = "event_seq long, user_id long, item_id long, unix_ts long" + (
        ", interaction double" if weighted else ""
    )
    return literal_table(
        spark, [(seq, *visit) for seq, visit in enumerate(visits, start=1)], schema
    )


def sessions_table(spark, sessions):
    """Build a visits DataFrame with one single-session user per list of items."""
    visits = [
        (user_id, item_id, unix_ts)
        for user_id, item_ids in enumerate(sessions)
        for unix_ts, item_id in enumerate(item_ids)
    ]
    return visits_table(spark, visits)


def requests_table(spark, seed_lists):
    """Build a requests DataFrame, using each list's index in ``seed_lists`` as its ``query_id``."""
    return literal_table(
        spark, enumerate(seed_lists), "query_id long, item_ids array<long>"
    )


def items_table(spark, items):
    return literal_table(
        spark, items, "item_id long, category string, hair string, eyes string"
    )


def rows(table, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    collected = (table.select(*columns) if columns else table).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_ranked(table, value="item_id", key="query_id", rank="rec_rank"):
    """Collect each key's values in rank order, asserting that ranks are consecutive and start at 1."""
    values_by_key = {}
    for row_key, row_rank, row_value in rows(table, key, rank, value):
        values_by_key.setdefault(row_key, []).append(row_value)
        assert row_rank == len(values_by_key[row_key])
    return values_by_key


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in pathlib.Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _sort_for_comparison(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_matches_sql(result, sql, folder):
    """Assert that column names, types and rows match the DuckDB result, comparing floats to nine digits."""
    actual = _sort_for_comparison(result.toArrow())
    expected = _sort_for_comparison(connect_duckdb(folder).sql(sql).to_arrow_table())
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def physical_plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def find_slow_operators(plans):
    """Find Cartesian products, broadcast nested loop joins and row-at-a-time Python UDFs in physical plans."""
    return re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def rows_scanned(table):
    """Execute the query and return the number of rows its file scans output, before Spark's post-scan filters."""
    table.collect()

    def count_scanned_rows(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return plan.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_scanned_rows(
                plan.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else plan.plan()
            )
        return sum(
            count_scanned_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return count_scanned_rows(table._jdf.queryExecution().executedPlan())


def simulate_partial_write(path):
    """Simulate an interrupted write by creating a directory with a corrupt file and no completion marker."""
    path = pathlib.Path(path)
    path.mkdir(parents=True)
    # Placeholder text stands in for a truncated Parquet file.
    (path / "part-00000.parquet").write_text("cut off")


def corrupt_files(files):
    """Overwrite data files with placeholder bytes so that reads fail. Return a function that restores them."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(b"?" * len(content))
    return lambda: [
        path.write_bytes(content) for path, content in original_contents.items()
    ]
