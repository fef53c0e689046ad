"""Event-time windows over the click stream."""

from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.times import SECOND_MS
from clicktide.jobs import traffic, windows
from clicktide.operators.user_logic import Accumulator, combine_accumulators
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import replay
from clicktide.sources.tables import CLICK_LOG

URL_PAGE_VIEWS_SQL = f"""
SELECT url, {sql.bounds(10_000)}, count(*) AS views FROM {sql.TIMED_CLICKS} GROUP BY ALL
"""


def url_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per URL in 10-second windows, including late clicks."""
    return replay(spark, data_dir, traffic.page_views, CLICK_LOG)


USER_WINDOW_COUNTS_SQL = f"""
SELECT user_id, window_start_ms, window_end_ms, count(*) AS clicks
FROM {sql.windowed_arrivals(600_000)} WHERE NOT late GROUP BY ALL
"""


def user_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per user in 10-minute windows, excluding late clicks."""
    return replay(spark, data_dir, windows.count_in_windows, CLICK_LOG)


SHORT_WINDOW_COUNTS_SQL = f"""
SELECT user_id, window_start_ms, window_end_ms, count(*) AS clicks
FROM {sql.windowed_arrivals(100)} WHERE NOT late GROUP BY ALL
"""


def short_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per user in 100-millisecond windows, routing late clicks to a side output."""
    return replay(
        spark,
        data_dir,
        windows.count_in_windows,
        CLICK_LOG,
        window_ms=100,
        keep_late=True,
    )


USER_WINDOW_TS_SUM_SQL = f"""
SELECT user_id, window_start_ms, window_end_ms, CAST(sum(ts_ms) AS DECIMAL(38, 0)) AS ts_sum
FROM {sql.windowed_arrivals(60_000)} WHERE NOT late GROUP BY ALL
"""


def user_window_ts_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum click timestamps per user in one-minute windows, excluding late clicks."""
    return replay(spark, data_dir, windows.sum_times_in_windows, CLICK_LOG)


CLOSED_WINDOW_COUNTS_SQL = f"""
SELECT url, window_start_ms, window_end_ms, count(*) AS views
FROM {sql.windowed_arrivals(10_000, 30_000)}
WHERE NOT late AND window_end_ms <= (SELECT max(ts_ms) - 30000 FROM click_log)
GROUP BY ALL
"""


def closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views in closed windows of an ongoing stream with a 30-second watermark delay."""
    return replay(
        spark,
        data_dir,
        windows.count_in_windows,
        CLICK_LOG,
        end_of_input=False,
        window_ms=10 * SECOND_MS,
        delay_ms=30 * SECOND_MS,
        key="url",
        name="views",
    )


LATE_CLICK_SIDE_OUTPUT_SQL = f"""
SELECT seq, user_id, url, ts_ms, window_end_ms, watermark_ms
FROM {sql.windowed_arrivals(100)} WHERE late
"""


def late_click_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full click records that arrived after their 100-millisecond window closed."""
    return replay(spark, data_dir, windows.split_off_late_clicks, CLICK_LOG)


LATE_CORRECTION_MERGE_SQL = f"""
SELECT user_id, window_start_ms, window_end_ms,
    count(*) FILTER (NOT late) AS on_time_clicks, count(*) FILTER (late) AS late_clicks,
    count(*) AS clicks
FROM {sql.windowed_arrivals(600_000)} GROUP BY ALL
"""


def late_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish on-time 10-minute click counts per user, then correct them with late clicks."""
    return replay(spark, data_dir, windows.correct_with_late_clicks, CLICK_LOG)


SLIDING_USER_COUNTS_SQL = f"""
SELECT user_id, window_start_ms, window_end_ms, count(*) AS clicks
FROM {sql.SLIDING_CLICKS} GROUP BY ALL
"""


def sliding_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per user in one-hour windows sliding every 20 minutes."""
    return replay(spark, data_dir, traffic.sliding_clicks, CLICK_LOG)


USER_SESSIONS_SQL = sql.user_sessions(sql.TIMED_CLICKS)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks with a one-minute inactivity gap."""
    return replay(spark, data_dir, traffic.sessionize, CLICK_LOG)


CLICK_COUNT = Accumulator(
    create=int,
    add=lambda count, _: count + 1,
    merge=add,
    result=lambda count: (count,),
    schema="clicks bigint",
)


def _count_url_change(held: tuple | None, click: NamedTuple) -> tuple:
    last_url, change_count = held or (click.url, 0)
    return click.url, change_count + (click.url != last_url)


URL_CHANGES = Accumulator(
    create=lambda: None,
    add=_count_url_change,
    result=lambda held: held[1:],
    schema="url_changes bigint",
)

WINDOW_URL_CHANGES_SQL = f"""
SELECT user_id, window_start_ms, window_end_ms, count(*) AS clicks,
    count(*) FILTER (url IS DISTINCT FROM previous_url) AS url_changes
FROM (
    SELECT *,
        lag(url, 1, url) OVER (PARTITION BY user_id, window_start_ms ORDER BY seq) AS previous_url
    FROM {sql.windowed_arrivals(600_000)} WHERE NOT late)
GROUP BY ALL
"""


def stream_window_accumulator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and URL changes per user in 10-minute windows using stateful accumulators."""
    job = windows.accumulate_in_windows
    accumulator = combine_accumulators(CLICK_COUNT, URL_CHANGES)
    return replay(spark, data_dir, job, CLICK_LOG, deliveries=3, logic=accumulator)
