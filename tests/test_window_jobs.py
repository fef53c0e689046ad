"""Tests for window closing, timer firing and late data handling on short streams."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from clicktide.jobs import alerts, timers, traffic, windows
from clicktide.operators.user_logic import combine_accumulators
from clicktide.plans.windows import CLICK_COUNT
from tests.helpers import FileStream, collect_multiset, in_order, add_sequence_numbers

EIGHT_CLICKS = add_sequence_numbers(
    [
        ("Mary", "./home", 1000),
        ("Bob", "./cart", 2000),
        ("Tom", "./cart", 3000),
        ("Ken", "./cart", 3500),
        ("Bob", "./cart", 4000),
        ("Lucy", "./cart", 4200),
        ("Bob", "./cart", 5000),
        ("Bob", "./cart", 6000),
    ]
)


def make_clicks_at(*timestamps_ms, first_seq=0, url="u"):
    return add_sequence_numbers(
        (("a", url, ts_ms) for ts_ms in timestamps_ms), first_seq
    )


def test_end_of_input_closes_last_window(spark, stream):
    stream.add(EIGHT_CLICKS)
    assert windows.sum_times_in_windows(spark, stream.run()).collect() == []
    sums_df = windows.sum_times_in_windows(spark, stream.run(end_of_input=True))
    expected = {"Mary": 1000, "Bob": 17000, "Tom": 3000, "Ken": 3500, "Lucy": 4200}
    assert dict(sums_df.select("user_id", "ts_sum").collect()) == expected


def test_each_click_is_assigned_to_three_sliding_windows(spark, stream):
    stream.add(EIGHT_CLICKS)
    counts_df = traffic.sliding_clicks(spark, stream.run())
    window_starts = (-2_400_000, -1_200_000, 0)
    assert counts_df.count() == 15
    assert sorted(counts_df.filter("clicks > 1").collect()) == [
        ("Bob", start, start + 3_600_000, 4) for start in window_starts
    ]


@pytest.mark.parametrize("window_ms, slide_ms", [(10, 4), (4, 10)])
def test_window_duration_need_not_be_multiple_of_slide(
    spark, stream, window_ms, slide_ms
):
    timestamps = range(-25, 25, 3)
    stream.add(make_clicks_at(*timestamps))
    counts_df = traffic.sliding_clicks(spark, stream.run(), window_ms, slide_ms)
    assert dict(counts_df.select("window_start_ms", "clicks").collect()) == Counter(
        start
        for start in range(-40, 40, slide_ms)
        for ts in timestamps
        if 0 <= ts - start < window_ms
    )


def test_closed_window_is_emitted_and_evicted_from_state(spark, stream):
    def collect_emitted_windows():
        counts_df = windows.count_in_windows(
            spark, stream.run(), 10_000, delay_ms=5_000, keep_late=True
        )
        return in_order(counts_df, "window_start_ms")

    stream.add(make_clicks_at(1_000, 14_999, 9_999))
    assert collect_emitted_windows() == []
    stream.add(make_clicks_at(15_000, 2_000, 10_000, first_seq=3))
    assert collect_emitted_windows() == [("a", 0, 10_000, 2)]

    state_df = spark.read.parquet(
        f"{stream.run().state_path('held')}/_snapshots/batch_id=1"
    )
    assert state_df.collect() == [("a", 10_000, 20_000, 3)]
    assert spark.read.parquet(str(stream.output / "late")).select("seq").collect() == [
        (4,)
    ]


def test_separates_late_from_out_of_order_clicks_without_data_loss(spark, stream):
    stream.add(make_clicks_at(1_000, 25_000))
    stream.add(make_clicks_at(2_000, 21_000, None, first_seq=2))
    late_df = windows.split_off_late_clicks(spark, stream.run(), window_ms=10_000)
    main_df = spark.read.parquet(str(stream.output / "main"))
    assert late_df.collect() == [(2, "a", "u", 2_000, 10_000, 25_000)]
    assert sorted(row.seq for row in main_df.collect()) == [0, 1, 3, 4]


def test_late_click_increments_existing_page_view_row(spark, stream):
    stream.add(make_clicks_at(9_999, 10_000, 10**9))
    stream.add(make_clicks_at(0, -1, first_seq=3))
    views_df = traffic.page_views(spark, stream.run(end_of_input=True))
    expected = {-10_000: 1, 0: 2, 10_000: 1, 10**9: 1}
    assert dict(views_df.select("window_start_ms", "views").collect()) == expected
    for recursive in (False, True):
        stored_df = spark.read.parquet(
            str(stream.output), recursiveFileLookup=recursive
        )
        assert collect_multiset(
            stored_df.select(*views_df.columns)
        ) == collect_multiset(views_df)


def test_late_corrections_write_late_clicks_to_side_output(spark, stream):
    stream.add(make_clicks_at(5, 600_000))
    stream.add(make_clicks_at(7, first_seq=2))
    counts_df = windows.correct_with_late_clicks(spark, stream.run())
    assert counts_df.collect() == [("a", 0, 600_000, 1, 1, 2)]
    late_df = spark.read.parquet(str(stream.output / "late")).drop("batch_id")
    assert late_df.collect() == [(2, "a", "u", 7, 600_000)]


@pytest.mark.parametrize("logic", [CLICK_COUNT, replace(CLICK_COUNT, merge=None)])
def test_open_window_stores_one_accumulator_and_emits_on_close(spark, stream, logic):
    stream.add(make_clicks_at(1, 2, 3))
    stream.add(make_clicks_at(4, 5, 11, 6, 12, first_seq=3))
    stream.add(make_clicks_at(13, first_seq=8))
    job = partial(
        windows.accumulate_in_windows,
        spark,
        logic=combine_accumulators(logic),
        window_ms=10,
    )
    assert job(stream.run()).collect() == [("a", 0, 10, 5)]
    state_df = spark.read.parquet(
        f"{stream.run().state_path('held')}/_snapshots/batch_id=2"
    )
    assert [row[:3] for row in state_df.collect()] == [("a", 10, 20)]
    assert collect_multiset(job(stream.run(end_of_input=True))) == {
        ("a", 0, 10, 5): 1,
        ("a", 10, 20, 3): 1,
    }


@pytest.mark.parametrize(
    "job, folder, subject",
    [
        (traffic.traffic_spikes, "_changes/", "./basket"),
        (timers.alert_abandoned_baskets, "_changes/", "a"),
        (alerts.publish_alerts, "", "spike"),
    ],
    ids=["spikes", "baskets", "final alerts"],
)
def test_alert_is_readable_while_job_is_running(spark, stream, job, folder, subject):
    stream.add(
        [*make_clicks_at(1, 2, 3, 4, 5, url="./basket"), (5, "b", "./basket", 700_000)]
    )
    batch_path = stream.output / f"{folder}batch_id=0"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, stream.run(interval="100 milliseconds"))
        try:
            while not batch_path.exists() and not future.done():
                time.sleep(0.1)
            subjects = {row[0] for row in spark.read.parquet(str(batch_path)).collect()}
            assert subject in subjects and "b" not in subjects and not future.done()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()


def test_late_views_update_spike_table_but_not_final_alerts(spark, tmp_path):
    spike_stream = FileStream(tmp_path / "revised")
    alert_stream = FileStream(tmp_path / "final")
    for stream in (spike_stream, alert_stream):
        stream.add(make_clicks_at(*range(60_000, 60_005), 120_000))
        stream.add(make_clicks_at(*range(5), 10**7, first_seq=6))
    assert traffic.traffic_spikes(spark, spike_stream.run()).collect() == [
        ("u", 0, 5, 0)
    ]
    assert alerts.publish_alerts(spark, alert_stream.run()).collect() == [
        ("spike", "u", 119_999, 5)
    ]
    state_df = spark.read.parquet(
        f"{alert_stream.run().state_path('views')}/_snapshots/batch_id=1"
    )
    assert state_df.count() == 1


def test_late_click_merges_two_sessions(spark, stream):
    stream.add(make_clicks_at(0, 60_000, 120_001))
    separate_sessions = [("a", 0, 120_000, 2), ("a", 120_001, 180_001, 1)]
    assert (
        sorted(traffic.sessionize(spark, stream.run()).collect()) == separate_sessions
    )
    stream.add(make_clicks_at(100_000, first_seq=3))
    assert traffic.sessionize(spark, stream.run()).collect() == [("a", 0, 180_001, 4)]


def test_timer_fires_once_when_event_time_reaches_it(spark, stream):
    def collect_fired_timers(**run_options):
        result_df = timers.fire_click_timers(spark, stream.run(**run_options))
        return in_order(
            result_df.filter("kind = 'timer'").select("time_ms", "seq"), "time_ms"
        )

    stream.add(make_clicks_at(1_000, 1_000, 1_010))
    assert collect_fired_timers() == [(1_010, 0)]
    stream.add(make_clicks_at(1_000, 1_010, first_seq=3))
    assert collect_fired_timers(end_of_input=True) == [(1_010, 0), (1_020, 2)]


def test_basket_alert_fires_on_timeout_and_is_retracted_by_late_payment(spark, stream):
    stream.add(make_clicks_at(0, url="./basket"))
    assert timers.alert_abandoned_baskets(spark, stream.run()).collect() == []
    stream.add(make_clicks_at(600_000, first_seq=1))
    assert timers.alert_abandoned_baskets(spark, stream.run()).collect() == [
        ("a", 0, 600_000)
    ]
    stream.add(make_clicks_at(0, first_seq=2, url="./pay"))
    assert timers.alert_abandoned_baskets(spark, stream.run()).collect() == []


def test_rejects_batches_out_of_arrival_order(spark, stream):
    stream.add(make_clicks_at(1, first_seq=5))
    stream.add(make_clicks_at(2, first_seq=4))
    with pytest.raises(StreamingQueryException, match="seq 4 came after 5"):
        timers.report_out_of_order(spark, stream.run())


def test_finished_stream_allows_rerun_but_rejects_new_input(spark, stream):
    stream.add(make_clicks_at(1))
    for _ in range(2):
        counts_df = windows.count_in_windows(spark, stream.run(end_of_input=True))
        assert collect_multiset(counts_df) == {("a", 0, 600_000, 1): 1}
    stream.add(make_clicks_at(2, first_seq=1))
    with pytest.raises(StreamingQueryException, match="after the end of input"):
        windows.count_in_windows(spark, stream.run())
