"""Consuming, publishing and monitoring message topics."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics.topics import delivery_health, group_lag
from clicktide.jobs import topics as jobs
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import replay, create_temp_run
from clicktide.sources.tables import CLICK_LOG, GROUP_OFFSETS, TOPIC_RECORDS

# 2025-03-08 00:00 UTC: the time at which the consumer group resumes.
_RESUME_AT_MS = 1_741_392_000_000

_LATEST_COMMITS = """(
    SELECT * FROM group_offsets
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY group_id, topic, partition_id))"""

TOPIC_CONSUME_SQL = f"""
SELECT partition_id, msg_offset, 'Kafka> ' || {sql.decode_utf8("msg_value")} AS line
FROM topic_records WHERE topic = 'quickstart-events' AND msg_value IS NOT NULL
"""


def topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the plain-text topic and format each delivered record as a labelled line."""
    return replay(
        spark,
        data_dir,
        jobs.consume,
        TOPIC_RECORDS,
        topic="quickstart-events",
        group="line-writer",
    )


TOPIC_PUBLISH_USERS_SQL = """
SELECT seq, 'test' AS topic, encode(user_id) AS msg_value FROM click_log WHERE user_id IS NOT NULL
"""


def topic_publish_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per click, with the user ID as its value."""
    return replay(spark, data_dir, jobs.publish_users, CLICK_LOG, topic="test")


TOPIC_TO_TABLE_EXACTLY_ONCE_SQL = f"""
SELECT topic, partition_id, msg_offset, msg_time,
    {sql.decode_utf8("msg_key")} AS key_text, {sql.decode_utf8("msg_value")} AS value_text
FROM {sql.MESSAGES}
"""


def topic_to_table_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message to a table exactly once, stopping and restarting the job halfway."""
    return replay(spark, data_dir, jobs.store_messages, TOPIC_RECORDS, deliveries=2)


TOPIC_RESUME_FROM_OFFSETS_SQL = f"""
WITH messages AS (
    SELECT *,
        max(msg_offset) FILTER (epoch_us(msg_time) < {_RESUME_AT_MS} * 1000)
            OVER (PARTITION BY partition_id) AS latest_offset
    FROM {sql.MESSAGES} WHERE topic = 'clicks'),
commits AS (SELECT * FROM {_LATEST_COMMITS} WHERE group_id = 'consumer-group')
SELECT partition_id, msg_offset,
    CASE WHEN next_offset IS NULL THEN 'latest' ELSE 'commit' END AS started_from,
    {sql.decode_utf8("msg_value")} AS value_text
FROM messages LEFT JOIN commits USING (topic, partition_id)
WHERE coalesce(msg_offset >= next_offset, msg_offset > latest_offset, true)
"""


def topic_resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume clicks from a group's committed offsets, falling back to the latest offset."""
    run = create_temp_run(spark, TOPIC_RECORDS.path(data_dir), "resume")
    return jobs.consume_from_commits(
        spark,
        run,
        "clicks",
        "consumer-group",
        GROUP_OFFSETS.path(data_dir),
        now_ms=_RESUME_AT_MS,
    )


TOPIC_PARTITION_WATERMARKS_SQL = f"""
WITH timed AS (SELECT * FROM {sql.MESSAGES} WHERE msg_time IS NOT NULL),
marks AS (
    SELECT topic, partition_id, max(msg_time) AS partition_watermark,
        min(max(msg_time)) OVER (PARTITION BY topic) AS topic_watermark
    FROM timed GROUP BY topic, partition_id)
SELECT topic, partition_id, partition_watermark, topic_watermark,
    count(*) FILTER (msg_time > topic_watermark) AS waiting_messages
FROM timed JOIN marks USING (topic, partition_id) GROUP BY ALL
"""


def topic_partition_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's watermark and count of messages ahead of the slowest partition."""
    return replay(spark, data_dir, jobs.track_partition_times, TOPIC_RECORDS)


TOPIC_PAGE_VIEWS_TO_TOPIC_SQL = f"""
SELECT url, {sql.floor_to_interval("ts_ms", 10_000)} AS window_start_ms, count(*) AS views
FROM {sql.TOPIC_CLICKS} GROUP BY ALL
"""


def topic_page_views_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest page-view counts published by a topic-to-topic job restarted halfway."""
    return replay(spark, data_dir, jobs.publish_page_views, TOPIC_RECORDS, deliveries=2)


CONSUMER_GROUP_LAG_SQL = f"""
SELECT group_id, c.topic, c.partition_id, next_offset,
    count(msg_offset) AS pending_messages, min(msg_time) AS oldest_pending_time
FROM {_LATEST_COMMITS} AS c LEFT JOIN {sql.MESSAGES} AS m
    ON m.topic = c.topic AND m.partition_id = c.partition_id AND msg_offset >= next_offset
GROUP BY ALL
"""


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag: the number of messages each group would read after a restart."""
    return group_lag(
        TOPIC_RECORDS.read(spark, data_dir), GROUP_OFFSETS.read(spark, data_dir)
    )


TOPIC_DELIVERY_HEALTH_SQL = f"""
SELECT topic, partition_id, count(DISTINCT msg_offset) AS messages,
    count(*) - count(DISTINCT msg_offset) AS redeliveries,
    count(DISTINCT msg_offset) FILTER (msg_value IS NULL OR msg_value = '') AS no_value,
    count(DISTINCT msg_offset) FILTER (encode(text) <> msg_value) AS malformed,
    count(DISTINCT msg_offset) FILTER (msg_time IS NULL) AS no_time
FROM (SELECT *, {sql.decode_utf8("msg_value")} AS text FROM topic_records)
GROUP BY topic, partition_id
"""


def topic_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries and invalid messages per topic partition."""
    return delivery_health(TOPIC_RECORDS.read(spark, data_dir))
