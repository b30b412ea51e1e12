"""Tests for column functions. The malformed inputs in this module are synthetic."""

import csv
import datetime
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktrail.functions.numbers import rank_key, usable_weight
from clicktrail.functions.text import (
    csv_fields,
    join_ids,
    json_integer,
    parse_decimal,
    parse_id,
    parse_id_list,
)
from clicktrail.functions.times import to_epoch_seconds, floor_to, week_start, utc_date
from clicktrail.sources.tables import literal_table


def evaluate(spark, function, values, data_type="string"):
    df = literal_table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_parse_id_accepts_only_ascii_digits_in_long_range(spark):
    texts = [
        "007",
        " 7 ",
        "\t7",
        "7\n",
        "-7",
        "٧",
        "",
        None,
        str(2**63 - 1),
        str(2**63),
    ]
    assert evaluate(spark, parse_id, texts) == [7, *[None] * 7, 2**63 - 1, None]
    assert evaluate(spark, lambda text: parse_id(text, padded=True), texts[:3]) == [
        7,
        7,
        None,
    ]


def test_parse_decimal_accepts_only_plain_notation(spark):
    assert evaluate(
        spark, parse_decimal, ["-1.5", "2", "1e3", "NaN", "high", "1d"]
    ) == [-1.5, 2.0, *[None] * 4]


def test_parse_id_list_preserves_order_and_duplicates(spark):
    texts = [" 1, 2,x,-3,4.0,,007,2 ", "1 2,+3,[4],5;6", f"{2**63},\t1\r", "", None]
    assert evaluate(spark, parse_id_list, texts) == [[1, 2, 7, 2], [], [1], [], None]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("019 ,\t\n-.x", max_size=25), min_size=20, max_size=40))
def test_parse_id_list_matches_python_reference(spark, texts):
    tokens = [[token.strip() for token in text.split(",")] for text in texts]
    expected = [
        [int(token) for token in row if token.isdigit() and int(token) < 2**63]
        for row in tokens
    ]
    assert evaluate(spark, parse_id_list, texts) == expected


def test_join_ids_returns_empty_string_for_empty_or_null_array(spark):
    assert evaluate(spark, join_ids, [[5_000_000_000, 1], [], None], "array<long>") == [
        "5000000000,1",
        "",
        "",
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é\t', max_size=5), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert evaluate(spark, csv_fields, buffer.getvalue().splitlines()) == expected


def test_csv_fields_handles_very_long_lines(spark):
    assert evaluate(spark, csv_fields, ['"' + '1,""' * 50_000 + '",x']) == [
        ['1,"' * 50_000, "x"]
    ]


def test_json_integer_requires_integer_field_in_valid_object(spark):
    documents = [
        '{"k": -5}',
        '{"k": "1"}',
        '{"k": 1.0}',
        '{"k": 1} x',
        '{"k": 1}]}',
        '[{"k": 1}]',
        "1",
        "",
        None,
    ]
    assert evaluate(spark, lambda text: json_integer(text, "k"), documents) == [
        -5,
        *[None] * 8,
    ]


def test_json_integer_rejects_injection_into_wrapper_document(spark):
    documents = [
        '{"k":1}],"x":[',
        '{"k":1}],"whole":true}',
        '{"k":1},"whole":true}',
        '{"k":1},"x":2',
    ]
    assert (
        evaluate(spark, lambda text: json_integer(text, "k"), documents) == [None] * 4
    )


def test_time_functions_handle_pre_epoch_values(spark):
    assert evaluate(
        spark, lambda ts: floor_to(ts, 10), [-11, -10, -1, 0, 19], "long"
    ) == [-20, -10, -10, 0, 10]
    assert evaluate(spark, utc_date, [-1], "long") == [datetime.date(1969, 12, 31)]
    assert evaluate(spark, lambda ts: week_start(utc_date(ts)), [0], "long") == [
        datetime.date(1969, 12, 29)
    ]


def test_to_epoch_seconds_preserves_microseconds(spark):
    seconds = evaluate(
        spark,
        lambda micros: to_epoch_seconds(F.timestamp_micros(micros)),
        [1744588800000001],
        "long",
    )
    assert str(seconds[0]) == "1744588800.000001"


def test_only_finite_non_negative_weights_are_usable(spark):
    weights = [0.0, 2.5, -1.0, float("nan"), float("inf"), None]
    assert evaluate(spark, usable_weight, weights, "double") == [0.0, 2.5, *[None] * 4]


def test_rank_key_ignores_floating_point_error(spark):
    noisy, baseline, higher = evaluate(
        spark, lambda score: rank_key(score, 9), [0.1 + 0.2, 0.3, 0.300000001], "double"
    )
    assert noisy == baseline < higher
