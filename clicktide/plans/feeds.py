"""Joins between the request and reply feeds."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics.feeds import reply_latency
from clicktide.functions.times import MINUTE_MS
from clicktide.jobs import feeds as jobs
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import replay
from clicktide.sources.tables import LEFT_FEED, RIGHT_FEED

_PAIRS = "left_feed AS l JOIN right_feed AS r USING (join_key)"

FULL_HISTORY_JOIN_SQL = f"""
SELECT join_key, l.seq AS left_seq, l.tag_name AS left_tag, l.ts_ms AS left_ts_ms,
    r.seq AS right_seq, r.tag_name AS right_tag, r.ts_ms AS right_ts_ms,
    printf('(%s,%s,%s) => (%s,%s,%s)',
        join_key, coalesce(l.tag_name, 'null'), coalesce(CAST(l.ts_ms AS VARCHAR), 'null'),
        join_key, coalesce(r.tag_name, 'null'), coalesce(CAST(r.ts_ms AS VARCHAR), 'null')) AS line
FROM {_PAIRS}
"""


def full_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join requests to replies on the join key, with no time bound."""
    return replay(
        spark, data_dir, jobs.join_histories, LEFT_FEED, RIGHT_FEED, deliveries=2
    )


FEED_INTERVAL_JOIN_SQL = f"""
SELECT join_key, l.seq AS left_seq, r.seq AS right_seq, l.tag_name AS left_tag,
    r.tag_name AS right_tag, r.ts_ms - l.ts_ms AS lag_ms
FROM {_PAIRS} WHERE lag_ms BETWEEN 0 AND 60000
"""


def feed_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the replies that follow it within one minute."""
    return replay(spark, data_dir, jobs.join_within, LEFT_FEED, RIGHT_FEED)


FEED_TIMEOUTS_SQL = f"""
WITH matches AS ({FEED_INTERVAL_JOIN_SQL})
SELECT 'left' AS side, * FROM left_feed WHERE seq NOT IN (SELECT left_seq FROM matches)
UNION ALL
SELECT 'right', * FROM right_feed WHERE seq NOT IN (SELECT right_seq FROM matches)
"""


def feed_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests and replies left unmatched by the one-minute interval join."""
    return replay(spark, data_dir, jobs.report_timeouts, LEFT_FEED, RIGHT_FEED)


FEED_REPLY_LATENCY_SQL = f"""
SELECT {sql.floor_to_interval("l.ts_ms", 600_000)} AS window_start_ms, l.tag_name AS left_tag,
    r.tag_name AS right_tag, count(*) AS pairs, sum(r.ts_ms - l.ts_ms) / count(*) AS mean_lag_ms,
    max(r.ts_ms - l.ts_ms) AS max_lag_ms
FROM {_PAIRS} WHERE l.ts_ms IS NOT NULL AND r.ts_ms IS NOT NULL
GROUP BY ALL
"""


def feed_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply latency per 10-minute window, channel and outcome."""
    requests_df = LEFT_FEED.read(spark, data_dir)
    replies_df = RIGHT_FEED.read(spark, data_dir)
    return reply_latency(requests_df, replies_df, 10 * MINUTE_MS)
