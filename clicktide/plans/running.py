"""Running aggregates: counts, means and the most active user."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import running as jobs
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import replay
from clicktide.sources.tables import CLICK_LOG

RUNNING_USER_CLICKS_SQL = """
SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS clicks_so_far
FROM click_log
"""


def running_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's running click count after each click."""
    return replay(spark, data_dir, jobs.running_counts, CLICK_LOG)


MOST_ACTIVE_USER_HISTORY_SQL = f"""
WITH counted AS ({RUNNING_USER_CLICKS_SQL}),
records AS (SELECT *, max(clicks_so_far) OVER (ORDER BY seq) AS top_clicks FROM counted),
held AS (
    SELECT seq, top_clicks,
        max(CASE WHEN clicks_so_far = top_clicks THEN seq END) OVER (ORDER BY seq) AS since
    FROM records)
SELECT held.seq, click_log.user_id AS top_user_id, top_clicks
FROM held JOIN click_log ON click_log.seq = held.since
"""


def most_active_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user with the highest running click count after each click."""
    return replay(spark, data_dir, jobs.leader_history, CLICK_LOG, deliveries=2)


TOP_USER_SQL = """
SELECT user_id, count(*) AS clicks, max(seq) AS last_seq
FROM click_log GROUP BY user_id ORDER BY clicks DESC, last_seq DESC LIMIT 1
"""


def top_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active user at the end of the stream."""
    return replay(spark, data_dir, jobs.current_leader, CLICK_LOG, deliveries=2)


EVERY_FIFTH_CLICK_MEAN_SQL = f"""
SELECT *, {sql.time_text("mean_ts_ms")} AS mean_time
FROM (
    SELECT user_id, count(*) OVER so_far AS click_no, seq,
        CAST(sum(ts_ms) OVER so_far // count(*) OVER so_far AS BIGINT) AS mean_ts_ms
    FROM {sql.TIMED_CLICKS} WINDOW so_far AS (PARTITION BY user_id ORDER BY seq))
WHERE click_no % 5 = 0
"""


def every_fifth_click_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each user's cumulative mean click timestamp on every fifth click by that user."""
    return replay(spark, data_dir, jobs.periodic_mean_times, CLICK_LOG, deliveries=2)
