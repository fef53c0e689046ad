"""Queries whose watermark advances between batches and determines how late rows are handled.

Queries with reference SQL replay their input in three batches, split at exact thirds of the
``seq`` range, so that the SQL can derive the watermark in effect for each row.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.urls import SHOP_PAGES
from clicktide.jobs import live as jobs
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import range_boundaries, replay
from clicktide.sources.tables import CLICK_LOG, LEFT_FEED, RIGHT_FEED

_replay_in_three_batches = partial(replay, deliveries=3, cut=range_boundaries)

_FINAL_WATERMARK = "(SELECT max(ts_ms) - 60000 FROM click_log)"


def _replay_batches_sql(table: str) -> str:
    """Build SQL for a table's timestamped rows, with their batch index as ``delivery``."""
    boundary = f"(SELECT min(seq) + (CAST(max(seq) AS HUGEINT) - min(seq)) * {{}} // 3 FROM {table})"
    batch_index = f"CAST(seq >= {boundary.format(1)} AS INT) + CAST(seq >= {boundary.format(2)} AS INT)"
    return f"(SELECT *, {batch_index} AS delivery FROM {table} WHERE ts_ms IS NOT NULL)"


def _watermarked_batches_sql(table: str, delay_ms: int, *other_tables: str) -> str:
    """Build SQL that adds ``watermark_ms``, the minimum watermark across tables at batch start."""
    max_event_times = ", ".join(
        f"coalesce((SELECT max(ts_ms) FROM {_replay_batches_sql(name)} WHERE delivery < later), -1e18)"
        for name in (table, *other_tables)
    )
    watermarks = f"""(
    SELECT later AS delivery, least({max_event_times}) - {delay_ms} AS watermark_ms
    FROM range(3) AS deliveries(later))"""
    return f"(SELECT * FROM {_replay_batches_sql(table)} JOIN {watermarks} USING (delivery))"


def live_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per URL in 10-second windows, each appended once; late clicks may be counted."""
    return replay(spark, data_dir, jobs.live_page_views, CLICK_LOG, deliveries=2)


CLOSED_SESSIONS_SQL = f"""
WITH on_time AS (SELECT * FROM {_watermarked_batches_sql("click_log", 60_000)} WHERE ts_ms > watermark_ms)
SELECT * FROM ({sql.user_sessions("on_time")}) WHERE session_end_ms <= {_FINAL_WATERMARK}
"""


def live_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions closed so far in an unbounded stream, each appended once."""
    return _replay_in_three_batches(
        spark, data_dir, jobs.live_sessions, CLICK_LOG, end_of_input=False
    )


PROMPT_REPLIES_SQL = f"""
SELECT join_key, l.seq AS left_seq, r.seq AS right_seq, r.ts_ms - l.ts_ms AS lag_ms
FROM {_watermarked_batches_sql("left_feed", 600_000, "right_feed")} AS l
JOIN {_watermarked_batches_sql("right_feed", 600_000, "left_feed")} AS r USING (join_key)
WHERE lag_ms BETWEEN 0 AND 60000 AND l.ts_ms > l.watermark_ms AND r.ts_ms > r.watermark_ms
"""


def live_feed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval join each request to replies within the next minute, evicting expired state."""
    return _replay_in_three_batches(
        spark, data_dir, jobs.live_replies, LEFT_FEED, RIGHT_FEED
    )


PAGE_SILENCE_ALERTS_SQL = f"""
WITH minutes AS (
    SELECT DISTINCT {sql.PAGE} AS page, {sql.bounds(60_000)}
    FROM {_watermarked_batches_sql("click_log", 60_000)} WHERE window_end_ms > watermark_ms),
active AS (
    SELECT * FROM minutes WHERE page IN {SHOP_PAGES}
    UNION ALL
    SELECT unnest({list(SHOP_PAGES)}), min(window_start_ms), min(window_start_ms) FROM minutes)
SELECT page, window_end_ms AS silent_since_ms, window_end_ms + 900000 AS alert_ts_ms
FROM active
QUALIFY alert_ts_ms <= least(
    lead(window_start_ms) OVER (PARTITION BY page ORDER BY window_end_ms), {_FINAL_WATERMARK})
"""


def page_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a shop page has no views for 15 minutes."""
    job = jobs.alert_silent_pages
    return _replay_in_three_batches(spark, data_dir, job, CLICK_LOG, end_of_input=False)
