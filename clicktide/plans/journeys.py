"""Sessions, navigation paths and retention."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import journeys, navigation, paths
from clicktide.functions.times import MINUTE_MS
from clicktide.plans import sql_parts as sql
from clicktide.sources.tables import CLICK_LOG

_SESSIONS = f"""(
    SELECT min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*) AS clicks,
        arg_min(page, click_no) AS landing_page
    FROM {sql.SESSION_CLICKS} GROUP BY user_id, session_no)"""

LANDING_PAGE_STATS_SQL = f"""
SELECT landing_page, count(*) AS sessions, count(*) FILTER (clicks = 1) AS bounces,
    avg(clicks) AS mean_clicks, avg(last_ms - first_ms) AS mean_duration_ms
FROM {_SESSIONS} GROUP BY landing_page
"""


def landing_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session count, bounces, mean depth and mean duration per landing page."""
    return journeys.landing_pages(CLICK_LOG.read(spark, data_dir))


URL_TRANSITIONS_SQL = f"""
SELECT from_url, to_url, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS move_share,
    avg(dwell) AS mean_dwell_ms
FROM {sql.TRANSITIONS} GROUP BY from_url, to_url
"""


def url_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate URL-to-URL transitions within sessions, including site exits."""
    return journeys.transitions(CLICK_LOG.read(spark, data_dir))


CHECKOUT_FUNNEL_SQL = f"""
WITH paths AS (
    SELECT {sql.utc_date("min(ts_ms)")} AS session_date,
        string_agg(
            CASE page WHEN './ware' THEN 'W' WHEN './basket' THEN 'B' WHEN './pay' THEN 'P'
                ELSE '-' END, '' ORDER BY click_no) AS path
    FROM {sql.SESSION_CLICKS} GROUP BY user_id, session_no)
SELECT session_date, count(*) AS sessions,
    count(*) FILTER (regexp_matches(path, 'W')) AS saw_product,
    count(*) FILTER (regexp_matches(path, 'W.*B')) AS saw_basket,
    count(*) FILTER (regexp_matches(path, 'W.*B.*P')) AS saw_pay
FROM paths GROUP BY session_date
"""


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions reaching each funnel step in order: product, basket, payment."""
    return journeys.checkout_funnel(CLICK_LOG.read(spark, data_dir))


SEARCH_ATTRIBUTION_SQL = f"""
WITH clicks AS {sql.COMPLETE_CLICKS},
searches AS (
    SELECT url AS search_url, count(*) AS searches FROM clicks WHERE page = './find' GROUP BY url),
credits AS (
    SELECT search.url AS search_url, pay.ts_ms - search.ts_ms AS lag_ms
    FROM clicks AS pay JOIN clicks AS search USING (user_id)
    WHERE pay.page = './pay' AND search.page = './find' AND lag_ms BETWEEN 0 AND 1800000
    QUALIFY row_number() OVER (PARTITION BY pay.seq ORDER BY lag_ms, search.seq DESC) = 1)
SELECT search_url, searches, count(lag_ms) AS payments, avg(lag_ms) AS mean_ms_to_pay
FROM searches LEFT JOIN credits USING (search_url) GROUP BY ALL
"""


def search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per search URL using last-touch attribution with a 30-minute lookback."""
    return journeys.search_conversions(CLICK_LOG.read(spark, data_dir), 30 * MINUTE_MS)


CONCURRENT_SESSIONS_SQL = f"""
SELECT minute_ms, count(*) AS open_sessions
FROM (
    SELECT first_ms,
        unnest(range({sql.floor_to_interval("first_ms", 60_000)}, last_ms + 60000, 60000)) AS minute_ms
    FROM {_SESSIONS})
WHERE minute_ms >= first_ms GROUP BY minute_ms
"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sessions at each minute boundary."""
    return journeys.open_sessions(CLICK_LOG.read(spark, data_dir))


DAILY_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, {sql.utc_date("ts_ms")} AS day
    FROM {sql.TIMED_CLICKS} WHERE user_id IS NOT NULL),
members AS (
    SELECT user_id, min(day) AS cohort_date, count(*) OVER (PARTITION BY min(day)) AS cohort_users
    FROM active GROUP BY user_id)
SELECT cohort_date, CAST(day - cohort_date AS INT) AS days_since, count(*) AS active_users,
    cohort_users, count(*) / cohort_users AS retention
FROM active JOIN members USING (user_id) GROUP BY cohort_date, days_since, cohort_users
"""


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first-seen date."""
    return journeys.retention(CLICK_LOG.read(spark, data_dir))


def url_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's PageRank in the transition graph."""
    return navigation.compute_url_pagerank(CLICK_LOG.read(spark, data_dir))


CLICK_DEPTH_SQL = f"""
WITH RECURSIVE edges AS (SELECT DISTINCT from_url, to_url FROM {sql.TRANSITIONS}),
found(url, depth) USING KEY (url) AS (
    SELECT DISTINCT from_url, 0 FROM edges WHERE from_url = './start'
    UNION ALL
    SELECT DISTINCT to_url, depth + 1 FROM found JOIN edges ON from_url = url
    WHERE to_url NOT IN (SELECT url FROM recurring.found))
SELECT url, depth FROM (SELECT DISTINCT from_url AS url FROM edges) LEFT JOIN found USING (url)
"""


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's shortest-path distance from the start page over observed transitions."""
    return navigation.url_depths(CLICK_LOG.read(spark, data_dir))


CHECKOUT_REACH_PROBABILITY_SQL = f"""
WITH RECURSIVE moves AS ({URL_TRANSITIONS_SQL}),
walk(url, chance, steps) AS (
    SELECT DISTINCT from_url, CAST(from_url = './pay' AS DOUBLE), 0 FROM moves
    UNION ALL
    SELECT from_url,
        CASE WHEN from_url = './pay' THEN 1 ELSE coalesce(sum(move_share * chance), 0) END,
        (SELECT max(steps) + 1 FROM walk)
    FROM moves LEFT JOIN walk ON to_url = url
    WHERE (SELECT max(steps) FROM walk) < 10 GROUP BY from_url)
SELECT url, chance AS reach_probability FROM walk WHERE steps = 10
"""


def checkout_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching the payment page within ten clicks of each URL."""
    return navigation.reach_probabilities(CLICK_LOG.read(spark, data_dir))


FREQUENT_CLICK_PATHS_SQL = f"""
WITH steps AS (
    SELECT * FROM {sql.SESSION_CLICKS}
    QUALIFY page IS DISTINCT FROM
        lag(page) OVER (PARTITION BY user_id, session_no ORDER BY click_no)),
visits AS (
    SELECT user_id, session_no, list(page ORDER BY click_no) AS pages FROM steps GROUP BY ALL),
spans AS (
    SELECT *, unnest(generate_series(head + 1, len(pages))) AS tail
    FROM (SELECT *, unnest(range(1, len(pages))) AS head FROM visits))
SELECT array_to_string(pages[head:tail], '#') AS path_text,
    CAST(tail - head + 1 AS INT) AS path_length,
    count(DISTINCT (user_id, session_no)) AS sessions,
    sessions / (SELECT count(*) FROM visits) AS session_share
FROM spans GROUP BY path_text, path_length
HAVING sessions >= 5 AND 1000 * sessions >= (SELECT count(*) FROM visits)
"""


def frequent_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths of any length that occur in at least five sessions and 0.1% of all sessions."""
    return paths.frequent_paths(CLICK_LOG.read(spark, data_dir))
