"""Watermarks, out-of-order events and timers."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics.disorder import (
    daily_lag_quantiles,
    count_late_clicks_by_setting,
)
from clicktide.jobs import timers as jobs
from clicktide.jobs.alerts import publish_alerts
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import replay
from clicktide.sources.tables import CLICK_LOG

_WINDOWS_MS = [100, 10_000, 60_000, 600_000]
_DELAYS_MS = [0, 1_000, 10_000, 60_000, 600_000, 3_600_000]

OUT_OF_ORDER_CLICKS_SQL = f"""
SELECT seq, user_id, ts_ms, watermark_ms, watermark_ms - ts_ms AS behind_ms
FROM {sql.WATERMARKED_CLICKS} WHERE ts_ms < watermark_ms
"""


def out_of_order_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks that arrive out of event-time order."""
    return replay(spark, data_dir, jobs.report_out_of_order, CLICK_LOG)


CLICK_TIMERS_SQL = f"""
SELECT 'arrival' AS kind, seq, user_id, ts_ms AS time_ms, watermark_ms FROM {sql.WATERMARKED_CLICKS}
UNION ALL
SELECT 'timer', min(seq), user_id, ts_ms + 10, NULL FROM {sql.TIMED_CLICKS} GROUP BY user_id, ts_ms
"""


def click_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each click with the watermark at arrival, and a per-user timer event 10 ms later."""
    return replay(spark, data_dir, jobs.fire_click_timers, CLICK_LOG)


ABANDONED_BASKET_ALERTS_SQL = f"""
WITH clicks AS (
    SELECT DISTINCT user_id, page, ts_ms FROM {sql.COMPLETE_CLICKS}
    WHERE page IN ('./basket', './pay'))
SELECT user_id, ts_ms AS basket_ts_ms, ts_ms + 600000 AS alert_ts_ms
FROM clicks AS basket
WHERE page = './basket' AND NOT EXISTS (
    SELECT 1 FROM clicks AS later
    WHERE later.user_id = basket.user_id
        AND later.ts_ms BETWEEN basket.ts_ms AND basket.ts_ms + 600000
        AND (later.page = './pay' OR later.ts_ms > basket.ts_ms))
"""


def abandoned_basket_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket views with no payment or further basket view within ten minutes."""
    return replay(spark, data_dir, jobs.alert_abandoned_baskets, CLICK_LOG)


LIVE_SHOP_ALERTS_SQL = f"""
WITH clicks AS (SELECT *, {sql.floor_to_interval("ts_ms", 60_000)} AS minute_ms FROM {sql.COMPLETE_CLICKS}),
candidates AS (
    SELECT 'spike' AS kind, url AS subject, minute_ms AS from_ms, minute_ms + 59999 AS due_ms
    FROM clicks GROUP BY url, minute_ms HAVING count(*) >= 5
    UNION
    SELECT 'basket', user_id, ts_ms, ts_ms + 600000 FROM clicks WHERE page = './basket'),
decided AS (
    SELECT *, (SELECT min(seq) FROM clicks WHERE ts_ms > due_ms) AS fired_seq FROM candidates)
SELECT kind, subject, due_ms, fired_seq
FROM decided JOIN clicks
    ON url = subject AND seq < fired_seq AND ts_ms BETWEEN from_ms - 600000 AND due_ms
WHERE kind = 'spike' GROUP BY kind, subject, due_ms, fired_seq
HAVING count(*) FILTER (ts_ms >= from_ms) > greatest(count(*) FILTER (ts_ms < from_ms), 4)
UNION ALL
SELECT kind, subject, due_ms, fired_seq
FROM decided JOIN clicks
    ON user_id = subject AND seq < fired_seq AND ts_ms BETWEEN from_ms AND due_ms
WHERE kind = 'basket' AND page IN ('./basket', './pay') GROUP BY kind, subject, due_ms, fired_seq
HAVING bool_and(page = './basket' AND ts_ms = from_ms)
"""


def live_shop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spike and abandoned-basket alerts fired so far, each with its triggering click."""
    return replay(
        spark, data_dir, publish_alerts, CLICK_LOG, deliveries=3, end_of_input=False
    )


WATERMARK_DELAY_TRADEOFF_SQL = f"""
WITH arrivals AS {sql.WATERMARKED_CLICKS},
settings AS (
    SELECT CAST(window_ms AS BIGINT) AS window_ms, CAST(unnest({_DELAYS_MS}) AS BIGINT) AS delay_ms
    FROM (SELECT unnest({_WINDOWS_MS}) AS window_ms)),
counted AS (
    SELECT *, (
        SELECT count(*) FROM arrivals
        WHERE {sql.floor_to_interval("ts_ms", "window_ms")} + window_ms + delay_ms <= watermark_ms
    ) AS late_clicks
    FROM settings)
SELECT *, late_clicks / nullif((SELECT count(*) FROM arrivals), 0) AS late_share FROM counted
"""


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks that would be dropped as late for each window size and watermark delay."""
    return count_late_clicks_by_setting(
        CLICK_LOG.read(spark, data_dir), _WINDOWS_MS, _DELAYS_MS
    )


def approx_disorder_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 lag of out-of-order clicks."""
    return daily_lag_quantiles(CLICK_LOG.read(spark, data_dir), [50, 90, 99])
