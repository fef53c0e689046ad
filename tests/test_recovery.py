"""Tests for failure recovery, batch retries and savepoints."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException

from clicktide.jobs import (
    alerts,
    changelogs,
    custom,
    ingest,
    live,
    recovery,
    running,
    sql,
    timers,
    traffic,
    windows,
)
from clicktide.jobs.feeds import join_histories, join_within, report_timeouts
from clicktide.plans.keyed_logic import (
    BLOCK_TIME_STATS,
    FIFO_MATCH_LOGIC,
    LATEST_REQUEST_LOGIC,
    make_view_count_logic,
)
from clicktide.plans.windows import URL_CHANGES
from clicktide.streaming.runs import StreamRun
from tests.helpers import FileStream, collect_multiset, in_order, add_sequence_numbers

CLICKS = add_sequence_numbers(
    zip("aabaabaa", "xyxxxyyx", [5, 700_000, 9, 5, 5, 8, 1_300_000, 700_001])
)

JOBS = {
    "leader history": running.leader_history,
    "state store": partial(sql.summarize, mode="stream"),
    "histogram": sql.activity_histogram,
    "page views": traffic.page_views,
    "late corrections": windows.correct_with_late_clicks,
    "timers": timers.fire_click_timers,
    "copies": ingest.drop_resent_clicks,
    "blocks": partial(custom.accumulate_click_blocks, logic=BLOCK_TIME_STATS),
    "own timers": partial(
        custom.process_with_timers, keys=["url"], logic=make_view_count_logic(10)
    ),
    "top lists": traffic.sliding_top_urls,
    "alerts": partial(alerts.publish_alerts, least_views=1),
    "accumulators": partial(windows.accumulate_in_windows, logic=URL_CHANGES),
    "live sessions": live.live_sessions,
    "compaction": partial(ingest.compact_clicks, every_batches=1),
    "own aggregate": partial(
        changelogs.aggregate_changes,
        group_by=["url"],
        aggregates=["COUNT(DISTINCT ts_ms) AS n"],
    ),
}

FEED_JOBS = {
    "whole history": join_histories,
    "interval": join_within,
    "timeouts": report_timeouts,
    "reruns": partial(
        custom.process_feeds, logic=LATEST_REQUEST_LOGIC, result_id=["right_seq"]
    ),
    "lists": partial(
        custom.process_feed_arrivals, logic=FIFO_MATCH_LOGIC, block_turns=2
    ),
    "state store": live.live_replies,
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_batch_retry_is_idempotent(spark, stream, job):
    stream.add(CLICKS[:4])
    stream.add(CLICKS[4:])
    first_result = collect_multiset(job(spark, stream.run()))
    stream.forget_last_commit()
    assert first_result
    assert collect_multiset(job(spark, stream.run())) == first_result


@pytest.mark.parametrize("job", FEED_JOBS.values(), ids=FEED_JOBS)
def test_two_feed_batch_retry_is_idempotent(spark, feeds, job):
    feeds.add(
        [(0, "a", "web", 1), (1, "b", "web", 2), (2, "c", "web", 2)],
        [(0, "a", "done", 3)],
    )
    feeds.add([(3, "a", "web", 3)], [(1, "b", "done", 4), (2, "a", "done", 5)])
    first_result = collect_multiset(feeds.run(spark, job))
    feeds.requests.forget_last_commit()
    assert first_result
    assert collect_multiset(feeds.run(spark, job)) == first_result


def test_crash_between_state_and_output_writes_does_not_double_count(
    spark, stream, monkeypatch
):
    class FailingBatchFolder(running.BatchFolder):
        def append(self, df, batch_id):
            if batch_id == 1:
                raise OSError("no space left")
            super().append(df, batch_id)

    stream.add(CLICKS[:4])
    stream.add(CLICKS[4:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no space"
    ):
        patch.setattr(running, "BatchFolder", FailingBatchFolder)
        running.running_counts(spark, stream.run())

    retried_batch_ids = []
    counts_df = running.running_counts(
        spark, stream.run(), after_write=retried_batch_ids.append
    )
    assert [row[2] for row in in_order(counts_df, "seq")] == [1, 2, 1, 3, 4, 2, 5, 6]
    assert retried_batch_ids == [1]


def test_failure_drill_injects_failure_and_propagates_other_errors(
    spark, stream, monkeypatch
):
    calls = []

    def running_counts_spy(*args, **kwargs):
        calls.append(kwargs)
        return running.running_counts(*args, **kwargs)

    monkeypatch.setattr(recovery, "running_counts", running_counts_spy)
    stream.add(CLICKS[4:])
    assert recovery.failure_drill(spark, stream.run(), fail_in_batch=0).count() == 4
    assert len(calls) == 2

    stream.add(CLICKS[:4])
    with pytest.raises(StreamingQueryException, match="out of order"):
        recovery.failure_drill(spark, stream.run())


def test_savepoint_is_reusable_and_skips_processed_input(spark, stream):
    savepoint_path = str(stream.folder / "saved")
    stream.add(CLICKS[:4])
    recovery.count_clicks(spark, stream.run())
    recovery.save_point(spark, stream.run(), savepoint_path)
    # Deliberately corrupt the first file so that any attempt to reread it fails.
    (stream.source / "1.parquet").write_text("no longer Parquet")
    stream.add(CLICKS[4:])

    for run_name, num_partitions in (("second", 1), ("third", 2)):
        run_dir = stream.folder / run_name
        run = replace(
            stream.run(), output=f"{run_dir}/output", checkpoint=f"{run_dir}/checkpoint"
        )
        counts_df = recovery.restart(
            spark, run, recovery.count_clicks, savepoint_path, num_partitions
        )
        assert (
            len(list(run_dir.glob("output/_changes/batch_id=0/part-*")))
            == num_partitions
        )
        assert dict(counts_df.collect()) == {"a": 6, "b": 2}
    assert dict(recovery.saved_counts(spark, savepoint_path).collect()) == {
        "a": 3,
        "b": 1,
    }


def test_savepoint_preserves_open_windows_timers_and_event_time(spark, tmp_path):
    job = JOBS["own timers"]
    savepoint_path = str(tmp_path / "saved")
    full_stream = FileStream(tmp_path / "whole")
    split_stream = FileStream(tmp_path / "halves")
    full_stream.add(CLICKS)
    split_stream.add(CLICKS[:4])
    before_restart = collect_multiset(job(spark, split_stream.run()))
    recovery.save_point(spark, split_stream.run(), savepoint_path)
    split_stream.add(CLICKS[4:])

    expected = collect_multiset(job(spark, full_stream.run(end_of_input=True)))
    for num_partitions in (2, 11):
        paths = (
            f"{tmp_path}/{num_partitions}/{subdir}"
            for subdir in ("output", "checkpoint")
        )
        run = StreamRun(str(split_stream.source), *paths, end_of_input=True)
        after_restart = collect_multiset(
            recovery.restart(spark, run, job, savepoint_path, num_partitions)
        )
        assert before_restart + after_restart == expected


def test_savepoint_rejects_state_store_job(spark, stream):
    stream.add(CLICKS)
    running.current_leader(spark, stream.run())
    with pytest.raises(ValueError, match="state store"):
        recovery.save_point(spark, stream.run(), str(stream.folder / "saved"))


def test_retry_succeeds_after_deleting_expirable_folders(spark, stream):
    for start in range(0, len(CLICKS), 2):
        stream.add(CLICKS[start : start + 2])
    job = partial(windows.count_in_windows, spark, window_ms=10**7)
    job(stream.run())

    expirable = recovery.expirable_folders(spark, str(stream.checkpoint)).collect()
    assert len(expirable) == 2
    for row in expirable:
        shutil.rmtree(row.path)
    stream.forget_last_commit()
    counts_df = job(stream.run(end_of_input=True)).select("user_id", "clicks")
    assert dict(counts_df.collect()) == {"a": 6, "b": 2}


def test_rejects_mismatched_output_and_checkpoint(spark, stream):
    stream.add(CLICKS)
    traffic.page_views(spark, stream.run())
    for overrides in (
        {"checkpoint": f"{stream.folder}/new"},
        {"output": f"{stream.folder}/other"},
    ):
        with pytest.raises(ValueError, match="belong together"):
            traffic.page_views(spark, replace(stream.run(), **overrides))


def test_job_with_trigger_interval_processes_new_files_until_stopped(spark, stream):
    written_batch_ids = Queue()
    stream.add(CLICKS[:4])
    with ThreadPoolExecutor() as pool:
        run = stream.run(interval="100 milliseconds")
        future = pool.submit(
            running.running_counts, spark, run, after_write=written_batch_ids.put
        )
        try:
            assert written_batch_ids.get(timeout=120) == 0
            stream.add(CLICKS[4:])
            assert written_batch_ids.get(timeout=120) == 1
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == len(CLICKS)


def test_rejects_trigger_interval_with_end_of_input():
    with pytest.raises(ValueError):
        StreamRun("in", "out", "progress", interval="1 second", end_of_input=True)
