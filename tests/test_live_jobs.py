"""Tests for streaming jobs whose watermark advances between micro-batches."""

import pytest

from clicktide.functions.times import DAY_MS
from clicktide.functions.urls import SHOP_PAGES
from clicktide.jobs import live as jobs
from clicktide.plans import live
from clicktide.plans.sql_parts import windowed_arrivals
from tests.helpers import connect_duckdb, add_sequence_numbers


def test_sessions_never_overlap_and_close_at_end_of_input(spark, stream):
    stream.add(add_sequence_numbers([("a", "u", 0), ("b", "u", 125_000)]))
    stream.add([(2, "a", "u", 30_000)])
    assert jobs.live_sessions(spark, stream.run()).collect() == [("a", 0, 60_000, 1)]
    assert spark.read.parquet(str(stream.output / "late")).select("seq").collect() == [
        (2,)
    ]
    sessions_df = jobs.live_sessions(spark, stream.run(end_of_input=True))
    assert sorted(sessions_df.collect()) == [
        ("a", 0, 60_000, 1),
        ("b", 125_000, 185_000, 1),
    ]


def test_hot_key_is_salted_in_later_time_buckets_and_still_joins_replies(
    spark, feeds, as_if_large
):
    feeds.add(
        add_sequence_numbers([("hot", "web", 0)] * 40),
        add_sequence_numbers([("hot", "done", 1)]),
    )
    assert feeds.run(spark, jobs.live_replies).count() == 40

    next_day_requests = add_sequence_numbers(
        [("hot", "web", DAY_MS)] * 40, first_seq=40
    )
    feeds.add(
        next_day_requests,
        add_sequence_numbers(
            [("hot", "done", 60_000), ("hot", "done", 60_001)], first_seq=1
        ),
    )
    joined_df = feeds.run(spark, jobs.live_replies)
    assert sorted(row[1:3] for row in joined_df.collect()) == [
        (request_seq, reply_seq) for request_seq in range(40) for reply_seq in (0, 1)
    ]
    state_reader = spark.read.format("statestore").option("joinSide", "left")
    buffered_df = state_reader.load(feeds.requests.run().stream_checkpoint).filter(
        "value.left_seq >= 40"
    )
    assert buffered_df.select("partition_id").distinct().count() > 4


def test_live_counts_are_between_on_time_and_total_counts(spark, awkward):
    rows = live.live_url_counts(spark, awkward).collect()
    views = {row[:3]: row.views for row in rows}
    bounds = connect_duckdb(awkward).sql(
        "SELECT url, window_start_ms, window_end_ms, count(*) FILTER (NOT late), count(*) "
        f"FROM {windowed_arrivals(10_000)} GROUP BY ALL"
    )
    assert len(views) == len(rows)
    for *window_key, on_time_count, total_count in bounds.fetchall():
        assert on_time_count <= views.pop(tuple(window_key), 0) <= total_count
    assert not views


def test_live_windows_align_to_multiples_of_window_length(spark, stream):
    stream.add(add_sequence_numbers([("a", "u", -1), ("a", "u", 7), ("a", "u", 13)]))
    views_df = jobs.live_page_views(spark, stream.run(end_of_input=True), window_ms=7)
    assert sorted(views_df.collect()) == [("u", -7, 0, 1), ("u", 7, 14, 2)]


def test_inactivity_alert_fires_once_per_gap_including_unseen_pages(spark, stream):
    unseen_page_alerts = [(page, 0, 900_000) for page in SHOP_PAGES if page != "./pay"]
    expected_alerts = sorted([("./pay", 60_000, 960_000), *unseen_page_alerts])
    stream.add(
        add_sequence_numbers([("a", "./pay", 5), ("a", "./elsewhere", 1_020_000)])
    )
    assert (
        sorted(jobs.alert_silent_pages(spark, stream.run()).collect())
        == expected_alerts
    )
    stream.add(
        add_sequence_numbers(
            [("a", "./pay", 1_100_000), ("a", "./elsewhere", 1_300_000)], 2
        )
    )
    assert (
        sorted(jobs.alert_silent_pages(spark, stream.run()).collect())
        == expected_alerts
    )
    with pytest.raises(ValueError, match="end of input"):
        jobs.alert_silent_pages(spark, stream.run(end_of_input=True))
