"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from clicktide.functions import text, times, urls
from clicktide.operators.click_text import parse_clicks
from clicktide.sources.literals import create_dataframe, create_indexed_dataframe


def assert_function_results(spark, function, input_type, expected):
    input_df = create_indexed_dataframe(
        spark, [(value,) for value in expected], f"number int, value {input_type}"
    )
    results = input_df.orderBy("number").select(function(col("value"))).collect()
    assert dict(zip(expected, (row[0] for row in results))) == expected


def test_tokens_drops_only_trailing_empty_tokens(spark):
    expected = {
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "  ": [],
    }
    assert_function_results(
        spark, text.tokens, "string", expected | {"a\tb\t": ["a\tb\t"], None: None}
    )


def test_words_are_never_empty(spark):
    assert_function_results(
        spark, text.words, "string", {" a  b\nc ": ["a", "b\nc"], "": []}
    )


def test_lines_strips_one_carriage_return_and_final_newline(spark):
    expected = {
        "": [],
        "\n": [""],
        "a\r\nb": ["a", "b"],
        "a\r\r\n\n": ["a\r", ""],
        "\r": [""],
    }
    assert_function_results(spark, text.lines, "string", expected)


def test_malformed_utf8_replacement_matches_python(spark):
    # Synthetic samples, including truncated, overlong and surrogate sequences.
    samples = [
        b"",
        b"a\xffb",
        b"\xe2\x82",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98\x80",
    ]
    assert_function_results(
        spark,
        text.utf8_text,
        "binary",
        {raw: raw.decode(errors="replace") for raw in samples},
    )


def test_record_formatting_renders_nulls_as_text(spark):
    clicks = [("Mary", "./home", 1000), ("o'k", None, None)]
    clicks_df = create_dataframe(
        spark, clicks, "user_id string, url string, ts_ms bigint"
    )
    columns = [col(name) for name in clicks_df.columns]
    formatted_df = clicks_df.select(
        text.prefix_with_label("Filter", text.format_event(*columns)),
        text.format_tuple(*columns),
    )
    assert formatted_df.collect() == [
        (
            "Filter> Event{user='Mary', url='./home', timestamp=1000}",
            "(Mary,./home,1000)",
        ),
        ("Filter> Event{user='o'k', url='null', timestamp=null}", "(o'k,null,null)"),
    ]


def test_time_text_uses_utc_during_session_timezone_dst_gap(spark):
    expected = {
        0: "1970-01-01 00:00:00.0",
        -1: "1969-12-31 23:59:59.999",
        1_741_487_400_250: "2025-03-09 02:30:00.25",
        None: None,
    }
    assert_function_results(spark, times.time_text, "bigint", expected)


def test_pre_epoch_timestamps_are_floored_while_division_truncates(spark):
    assert_function_results(
        spark,
        lambda ms: times.floor_to(ms, 10),
        "bigint",
        {-11: -20, -1: -10, 9: 0, 10: 10},
    )
    assert_function_results(
        spark, lambda ms: times.ceil_to(ms, 10), "bigint", {-11: -10, 0: 0, 1: 10}
    )
    assert_function_results(
        spark, lambda ms: times.div(ms, 5), "bigint", {-7: -1, 7: 1}
    )
    assert_function_results(
        spark, times.utc_date, "bigint", {-1: date(1969, 12, 31), 0: date(1970, 1, 1)}
    )
    assert_function_results(
        spark,
        times.utc_clock_ms,
        "timestamp_ntz",
        {datetime(1969, 12, 31, 23, 59, 59, 999_999): -1},
    )


def test_window_length_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        times.floor_to(lit(1), 0)


def test_extracts_pages_and_detects_product_urls(spark):
    assert_function_results(
        spark,
        urls.page,
        "string",
        {"./a?b#c": "./a", "./a#b?c": "./a", "?x": "", "./a ": "./a "},
    )
    assert_function_results(
        spark, urls.is_product, "string", {"./ware?id=7": True, "./ware?id=7\n": False}
    )


def test_parse_clicks_classifies_each_parse_error(spark):
    expected_statuses = {
        None: "missing",
        "  ": "blank",
        "a, b": "few_fields",
        " , b, 1": "no_user",
        "a, , 1": "no_url",
        "a, b, 1.0": "bad_time",
        "a, b, 1\n": "bad_time",
        " a , b,c , -5 ": "ok",
    }
    parsed_df = parse_clicks(
        create_dataframe(spark, [(line,) for line in expected_statuses], "line string"),
        "line",
    )
    assert {row.line: row.verdict for row in parsed_df.collect()} == expected_statuses
    assert parsed_df.filter("verdict = 'ok'").first()[1:4] == ("a", "b,c", -5)


def test_create_dataframe_rejects_schema_mismatch(spark):
    with pytest.raises(ValueError):
        create_dataframe(spark, [(1, 2)], "number int")
    with pytest.raises(ValueError):
        create_dataframe(spark, [("one",)], "number int")
