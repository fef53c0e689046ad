"""Traffic reports: watchlists, top-N rankings, dashboards, spikes and visitor estimates."""

from pyspark.sql import DataFrame, SparkSession

from clicktide import storage
from clicktide.analytics import traffic
from clicktide.functions.times import MINUTE_MS
from clicktide.jobs import traffic as jobs
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import replay
from clicktide.sources.tables import CLICK_LOG, EVENTS

_WATCHLIST = ["./start", "./basket", "./pay", "./closed"]

URL_WATCHLIST_SQL = f"""
WITH entries AS (
    SELECT CAST(generate_subscripts({_WATCHLIST}, 1) - 1 AS INT) AS list_no,
        unnest({_WATCHLIST}) AS url)
SELECT list_no, url, count(seq) AS views, max(ts_ms) AS last_ts_ms
FROM entries LEFT JOIN click_log USING (url) GROUP BY ALL
"""


def literal_url_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count and latest click time for each URL on a static watchlist."""
    return traffic.watchlist_activity(CLICK_LOG.read(spark, data_dir), _WATCHLIST)


TOP_URLS_SLIDING_SQL = f"""
WITH counts AS (
    SELECT window_start_ms, window_end_ms, url, count(*) AS views
    FROM {sql.SLIDING_CLICKS} WHERE url IS NOT NULL GROUP BY ALL)
SELECT window_start_ms, window_end_ms,
    CAST(row_number() OVER (PARTITION BY window_start_ms ORDER BY views DESC, url) AS INT) AS place,
    url, views
FROM counts QUALIFY place <= 10
"""


def top_urls_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 URLs by views in one-hour windows sliding every 20 minutes."""
    return replay(spark, data_dir, jobs.sliding_top_urls, CLICK_LOG)


WINDOW_TOP_USER_SQL = f"""
WITH counts AS (
    SELECT {sql.bounds(600_000)}, user_id, count(*) AS clicks, max(seq) AS last_seq
    FROM {sql.TIMED_CLICKS} GROUP BY ALL)
SELECT window_start_ms, window_end_ms, user_id, clicks,
    clicks / sum(clicks) OVER (PARTITION BY window_start_ms) AS click_share
FROM counts
QUALIFY row_number() OVER (PARTITION BY window_start_ms ORDER BY clicks DESC, last_seq DESC) = 1
"""


def window_top_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active user in each 10-minute window and their share of its clicks."""
    return traffic.get_top_user_per_window(
        CLICK_LOG.read(spark, data_dir), 10 * MINUTE_MS
    )


PAGE_VIEW_ROLLUP_SQL = f"""
SELECT window_ms, {sql.PAGE} AS page, {sql.floor_to_interval("ts_ms", "window_ms")} AS window_start_ms,
    count(*) AS views, count(DISTINCT user_id) AS visitors
FROM (
    SELECT *, CAST(unnest([10000, 60000, 600000, 3600000]) AS BIGINT) AS window_ms
    FROM {sql.TIMED_CLICKS} WHERE url IS NOT NULL)
GROUP BY ALL
"""


def page_view_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard rollup of views and exact visitor counts per page at four granularities."""
    output_path = f"{storage.create_temp_folder(spark, 'dashboard')}/rollup"
    return jobs.build_dashboard(spark, CLICK_LOG.path(data_dir), output_path)


URL_TRAFFIC_SPIKES_SQL = f"""
WITH minutes AS (
    SELECT url, {sql.floor_to_interval("ts_ms", 60_000)} AS window_start_ms, count(*) AS views
    FROM {sql.TIMED_CLICKS} WHERE url IS NOT NULL GROUP BY ALL)
SELECT *,
    CAST(coalesce(sum(views) OVER (
        PARTITION BY url ORDER BY window_start_ms RANGE BETWEEN 600000 PRECEDING AND 1 PRECEDING
    ), 0) AS BIGINT) AS prior_views
FROM minutes QUALIFY views >= 5 AND views > prior_views
"""


def url_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a URL had more views than in the previous 10 minutes combined."""
    return replay(spark, data_dir, jobs.traffic_spikes, CLICK_LOG)


EVENT_TYPE_HOURLY_TRAFFIC_SQL = """
SELECT event_type, window_start_ms, window_start_ms + 3600000 AS window_end_ms,
    count(*) AS views, count(DISTINCT user_id) AS visitors
FROM (
    SELECT *, epoch_ms(date_trunc('hour', ts)) AS window_start_ms FROM events WHERE ts IS NOT NULL)
GROUP BY ALL
"""


def event_type_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users per event type and hour in the events table."""
    return replay(spark, data_dir, jobs.event_traffic, EVENTS)


def approx_url_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views and approximate distinct visitors per URL and day."""
    return traffic.estimated_daily_visitors(CLICK_LOG.read(spark, data_dir))


def approx_sliding_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate site-wide distinct visitors in one-hour sliding windows from stored sketches."""
    return replay(spark, data_dir, jobs.sliding_visitors, CLICK_LOG)
