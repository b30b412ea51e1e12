"""Tests for file ingestion. The input files in this module, including the malformed lines, are synthetic."""

import pytest

from clicktrail import InputError
from clicktrail.jobs import loading
from clicktrail.sources.deliveries import read_lines
from clicktrail.sources.tables import literal_table
from tests.small_site import EXPECTED_REPORT, write_csv_files
from tests.support import simulate_partial_write, rows


def raw_lines_table(spark, **files):
    lines = [
        (name, line_id, line)
        for name, content in files.items()
        for line_id, line in enumerate(content)
    ]
    return literal_table(
        spark, lines, "file_name string, line_id long, raw_line string"
    )


def test_read_lines_preserves_order_across_partitions(spark, tmp_path):
    content = [f"line {i}" for i in range(500)]
    (tmp_path / "long.csv").write_text("\n".join(content))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [line for _, line in rows(lines, "line_id", "raw_line")] == content


def test_event_lines_are_accepted_or_rejected_with_a_reason(spark, folder):
    header = "item_id,user_id,referrer,interaction,timestamp"
    invalid_lines = [
        header,
        "x,1,,1,5",
        "2,1,,1,1741565170000",
        "2,1,,high,5",
        "2,1,,1,5,more",
    ]
    raw_lines = [header, '2, 1 ,"mail, weekly",,5\r', "", *invalid_lines]
    events = loading.load_events(
        raw_lines_table(spark, a=raw_lines, b=["user_id,item_id,timestamp", "3,4,0"]),
        folder,
    )
    assert rows(
        events, "file_name", "user_id", "item_id", "unix_ts", "interaction", "extra"
    ) == [
        ("a", 1, 2, 5, None, {"referrer": "mail, weekly"}),
        ("b", 3, 4, 0, 1.0, {}),
    ]
    reasons = [
        "bad user_id",
        "bad item_id",
        "bad timestamp",
        "bad interaction",
        "too many fields",
    ]
    assert rows(
        spark.read.parquet(f"{folder}/rejected"), "raw_line", "reason"
    ) == sorted(zip(invalid_lines, reasons))


def test_file_with_wrong_schema_is_rejected_with_a_warning(spark, folder):
    with pytest.warns(
        UserWarning, match="no (item_id|timestamp) column, among them users"
    ):
        assert (
            rows(
                loading.load_events(
                    raw_lines_table(spark, users=["user_id,country", "1,USA"]), folder
                )
            )
            == []
        )


def test_event_files_are_loaded_exactly_once(spark, folder):
    content = ["user_id,item_id,timestamp", "1,2,3", "1,2,3"]
    loading.load_events(raw_lines_table(spark, a=content), folder)
    simulate_partial_write(f"{folder}/accepted/batch=1")
    assert (
        rows(
            loading.load_events(raw_lines_table(spark, a=content), folder), "file_name"
        )
        == [("a",)] * 2
    )
    events = loading.load_events(raw_lines_table(spark, a=content, b=content), folder)
    assert rows(events, "file_name") == [("a",)] * 2 + [("b",)] * 2


def test_conflicting_rows_are_detected_per_file(spark, folder):
    lines = raw_lines_table(
        spark,
        a=["item_id,category,hair", "1,dj,red", "01,dj,red", "2,dj,red", "2,dj,"],
        b=["eyes,hair,category,item_id", "blue,red,DJ,1"],
    )
    with pytest.warns(UserWarning, match="1 file.* no eyes column, among them a"):
        items = loading.load_items(lines, folder)
    assert rows(items) == [("a", 1, "dj", "red", None), ("b", 1, "DJ", "red", "blue")]
    rejected = rows(spark.read.parquet(f"{folder}/rejected"), "line_id", "reason")
    assert rejected == [
        (3, "conflicting rows for item_id"),
        (4, "conflicting rows for item_id"),
    ]


def test_session_files_require_all_three_columns(spark, folder):
    with pytest.raises(InputError, match="no session_items column, among them short"):
        loading.load_sessions(
            raw_lines_table(spark, short=["session_id,user_id"]), folder
        )


@pytest.mark.filterwarnings("ignore:.*have no .* column")
def test_upsert_catalog_is_idempotent(spark, site, folder):
    catalog = loading.stored_catalog(spark, f"{folder}/catalog")
    catalog.upsert(0, site.catalog.filter("item_id <= 2"))
    lines = raw_lines_table(
        spark,
        b=["item_id,hair", "1,", "2,red"],
        a=["item_id,hair,eyes", "1,red,grey", "7,red,blue"],
    )
    merged = [
        (1, "dance", None, "grey"),
        (2, "dj", "red", "brown"),
        (7, None, "red", "blue"),
    ]
    statuses = ["updated", "unchanged", "inserted"]
    assert rows(loading.upsert_catalog(catalog, lines, folder)) == [
        (*row, status) for row, status in zip(merged, statuses)
    ]
    assert rows(loading.upsert_catalog(catalog, lines, folder)) == [
        (*row, "unchanged") for row in merged
    ]
    assert catalog.last_batch() == 1


def test_analyze_files_builds_report_from_csv(spark, tmp_path, folder):
    assert rows(
        loading.analyze_files(spark, *write_csv_files(tmp_path), folder).report
    ) == [EXPECTED_REPORT]
