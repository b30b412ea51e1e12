import os

import pytest

from clicktrail import build_session
from clicktrail.operators.dimensions import build_item_catalog, build_user_dimension
from clicktrail.operators.sessions import clean_visits
from clicktrail.sources import batches
from clicktrail.sources.scratch import materialize_all
from tests import awkward, small_site
from tests.support import physical_plan


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory):
    """Return a directory containing the smallest sample tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_edge_case_tables(f"{data_dir}/sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def site(spark):
    """Return a site dataset small enough to compute every expected result by hand."""
    visits, items, users = small_site.tables(spark)
    prepared = materialize_all(
        clean_visits(visits), build_item_catalog(items), build_user_dimension(users)
    )
    return small_site.Site(visits, items, users, *prepared)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def batch_scans(monkeypatch):
    """Capture every scan of stored batches planned during a test, including its filters."""
    scans = []
    original_scan = batches._BatchFolders._scan

    def record_scan(*args):
        scans.append(scan_df := original_scan(*args))
        return scan_df

    monkeypatch.setattr(batches._BatchFolders, "_scan", record_scan)
    return scans


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every table written during a test, including intermediate tables."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or get_writer(df)),
    )
    return plans
