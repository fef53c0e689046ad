"""Tests that approximate queries stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from clicktide.jobs.words import frequent_words
from clicktide.plans import sql_parts as sql
from clicktide.plans.event_time import (
    OUT_OF_ORDER_CLICKS_SQL,
    approx_disorder_quantiles,
)
from clicktide.plans.traffic import approx_sliding_visitors, approx_url_visitors
from clicktide.plans.words import BATCH_WORD_COUNT_SQL, approx_frequent_words
from clicktide.session import REPLAY_DELIVERIES_KEY
from tests.helpers import connect_duckdb


@pytest.fixture(params=["medium_tables", "awkward", "empty_tables"])
def tables(request, configure):
    configure(REPLAY_DELIVERIES_KEY, 2)
    return request.getfixturevalue(request.param)


def assert_visitors_are_close(df, tables, exact_sql):
    estimates = {row[:-1]: row.visitors for row in df.collect()}
    exact_counts = {
        row[:-1]: row[-1] for row in connect_duckdb(tables).sql(exact_sql).fetchall()
    }
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - visitors), visitors)
        for key, visitors in exact_counts.items()
    ]
    assert all(estimate >= 1 for estimate in estimates.values())
    assert all(error <= 3 + 0.2 * visitors for error, visitors in errors)
    outlier_count = sum(error > 2 + 0.05 * visitors for error, visitors in errors)
    assert outlier_count <= math.ceil(len(exact_counts) / 100)


def test_daily_visitors(spark, tables):
    exact_sql = f"""
        SELECT url, {sql.utc_date("ts_ms")}, count(*), count(DISTINCT user_id)
        FROM {sql.COMPLETE_CLICKS} GROUP BY ALL"""
    assert_visitors_are_close(approx_url_visitors(spark, tables), tables, exact_sql)


def test_sliding_visitors(spark, tables):
    exact_sql = f"""
        SELECT window_start_ms, window_end_ms, count(DISTINCT user_id)
        FROM {sql.SLIDING_CLICKS} WHERE user_id IS NOT NULL GROUP BY ALL"""
    assert_visitors_are_close(approx_sliding_visitors(spark, tables), tables, exact_sql)


def assert_frequent_words(rows, exact_counts, one_in):
    total = sum(exact_counts.values())
    assert {word for word, n in exact_counts.items() if n * one_in >= total} <= {
        row.word for row in rows
    }
    for word, estimate, total_tokens in rows:
        assert total_tokens == total
        assert (
            abs(estimate - exact_counts[word])
            <= total / one_in / 2
            <= exact_counts[word]
        )


def test_frequent_words(spark, tables):
    exact_counts = dict(connect_duckdb(tables).sql(BATCH_WORD_COUNT_SQL).fetchall())
    assert_frequent_words(
        approx_frequent_words(spark, tables).collect(), exact_counts, 1_000
    )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark, stream):
    exact_counts = Counter()
    for file_index in range(3):
        words = [f"{file_index}-{i}" for i in range(5_000)]
        words[::20], words[1::50] = ["edge"] * 250, ["near"] * 100
        stream.add_text(" ".join(words))
        exact_counts.update(words)
    rows = frequent_words(spark, stream.run(), one_in=20).collect()
    assert [row.word for row in rows] == ["edge"]
    assert_frequent_words(rows, exact_counts, 20)


def test_lag_quantiles(spark, tables):
    daily_lags_sql = f"""
        SELECT {sql.utc_date("watermark_ms")}, list(behind_ms ORDER BY behind_ms)
        FROM ({OUT_OF_ORDER_CLICKS_SQL}) GROUP BY ALL"""
    lags = dict(connect_duckdb(tables).sql(daily_lags_sql).fetchall())
    rows = sorted(approx_disorder_quantiles(spark, tables).collect())
    assert [row[:2] for row in rows] == [
        (day, pct) for day in sorted(lags) for pct in (50, 90, 99)
    ]
    for day, pct, click_count, lag_ms in rows:
        ranks = range(
            bisect_left(lags[day], lag_ms) + 1, bisect_right(lags[day], lag_ms) + 1
        )
        assert click_count == len(lags[day])
        assert any(
            abs(rank - click_count * pct / 100) <= 1 + click_count / 500
            for rank in ranks
        )
