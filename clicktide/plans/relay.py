"""Queries that copy, filter, repartition and format clicks."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics.traffic import time_columns
from clicktide.functions.times import SECOND_MS
from clicktide.jobs import relay as jobs
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import replay
from clicktide.sources.tables import CLICK_LINES, CLICK_LOG

CLICK_FILE_STREAM_SQL = "SELECT line_text FROM click_lines"


def click_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every line of the raw click files to a text sink without parsing."""
    return replay(spark, data_dir, jobs.copy_lines, CLICK_LINES, as_text_files=True)


FILTER_USER_CLICKS_SQL = """
SELECT seq,
    'Filter> Event{user=''' || user_id || ''', url=''' || coalesce(url, 'null')
        || ''', timestamp=' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || '}' AS line
FROM click_log WHERE user_id = 'kiosk_00'
"""


def filter_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks from the shop's shared kiosk account, formatted as labelled event lines."""
    return replay(spark, data_dir, jobs.follow_user, CLICK_LOG, user_id="kiosk_00")


def redistribute_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out every click to three branches and return its assigned partition in each."""
    return replay(spark, data_dir, jobs.redistribute, CLICK_LOG)


CLICK_TIME_COLUMNS_SQL = f"""
SELECT seq, {sql.time_text("ts_ms")} AS time_text,
    window_start_ms AS bucket_start_ms, window_end_ms AS bucket_end_ms,
    {sql.time_text("window_start_ms")} || ' ~ ' || {sql.time_text("window_end_ms")} AS bucket_text
FROM (SELECT seq, ts_ms, {sql.bounds(10_000)} FROM click_log)
"""


def click_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click's formatted timestamp and 10-second bucket."""
    return time_columns(CLICK_LOG.read(spark, data_dir), 10 * SECOND_MS)
