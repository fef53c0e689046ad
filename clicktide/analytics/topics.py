"""Topic health metrics: consumer offsets, consumer lag and event-time progress."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    octet_length,
    timestamp_millis,
    zeroifnull,
)

from clicktide.operators.aggregates import get_max_row_per_key
from clicktide.operators.skew import lookup_join
from clicktide.operators.timeline import Timeline, find_split_points, lowest, total
from clicktide.sources.topics import MESSAGE_ID_COLS

PARTITION_KEYS = ("topic", "partition_id")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest commit per partition, even if it rewinds the offset."""
    return get_max_row_per_key(commits, ["group_id", *PARTITION_KEYS], ["commit_id"])


def get_start_offsets(records: DataFrame, commits: DataFrame, now_ms: int) -> DataFrame:
    """Return a consumer's starting offset per partition, given its commits for one topic.

    Partitions without a commit start at the latest offset as of ``now_ms``. Only the offsets
    and timestamps of those partitions are read.
    """
    committed_offsets = latest_commits(commits).select("partition_id", "next_offset")
    committed_partitions = [row.partition_id for row in committed_offsets.collect()]
    latest_offsets = (
        records.filter(~col("partition_id").isin(committed_partitions))
        .filter(col("msg_time") < timestamp_millis(lit(now_ms)))
        .groupBy("partition_id")
        .agg((F.max("msg_offset") + 1).alias("latest_offset"))
    )
    return committed_offsets.join(latest_offsets, "partition_id", "full").select(
        "partition_id",
        coalesce("next_offset", "latest_offset").alias("next_offset"),
        isnotnull("next_offset").alias("committed"),
    )


def group_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the count and oldest timestamp of unread messages per consumer group and partition.

    Committed offsets are unioned with the messages and take their lag from a running count in
    descending offset order, so the cost does not grow with the number of groups.
    """
    messages = records.select(*MESSAGE_ID_COLS, "msg_time", lit(1).alias("is_message"))
    committed_offsets = latest_commits(commits).select(
        "group_id",
        *PARTITION_KEYS,
        col("next_offset").alias("msg_offset"),
        lit(0).alias("is_message"),
    )
    order_by = ["msg_offset", "is_message"]
    combined = messages.distinct().unionByName(
        committed_offsets, allowMissingColumns=True
    )
    backlog = (
        Timeline.of(
            combined,
            PARTITION_KEYS,
            order_by,
            find_split_points(messages, PARTITION_KEYS, order_by),
        )
        .reversed()
        .scan(
            pending_messages=total("is_message"), oldest_pending_time=lowest("msg_time")
        )
    )
    return backlog.rows.filter(col("is_message") == 0).select(
        "group_id",
        *PARTITION_KEYS,
        col("msg_offset").alias("next_offset"),
        "pending_messages",
        "oldest_pending_time",
    )


def latest_times(records: DataFrame) -> DataFrame:
    """Return the maximum ``msg_time`` per partition."""
    return records.groupBy(*PARTITION_KEYS).agg(F.max("msg_time").alias("msg_time"))


def count_blocked_messages(records: DataFrame, partition_times: DataFrame) -> DataFrame:
    """Count messages per partition ahead of the topic watermark, set by the slowest partition."""
    watermarks = partition_times.select(
        *PARTITION_KEYS,
        col("msg_time").alias("partition_watermark"),
        F.min("msg_time").over(Window.partitionBy("topic")).alias("topic_watermark"),
    )
    blocked_counts = (
        lookup_join(records, watermarks, PARTITION_KEYS)
        .filter(col("msg_time") > col("topic_watermark"))
        .groupBy(*PARTITION_KEYS)
        .agg(count_distinct("msg_offset").alias("waiting_messages"))
    )
    return watermarks.join(blocked_counts, list(PARTITION_KEYS), "left").fillna(
        {"waiting_messages": 0}
    )


def delivery_health(records: DataFrame) -> DataFrame:
    """Count messages, redeliveries and invalid messages by error type for each partition."""
    value = col("msg_value")
    messages = records.groupBy(
        *MESSAGE_ID_COLS,
        (zeroifnull(octet_length(value)) == 0).alias("no_value"),
        (~is_valid_utf8(value.cast("string"))).alias("malformed"),
        isnull("msg_time").alias("no_time"),
    ).agg(count("*").alias("deliveries"))
    return messages.groupBy(*PARTITION_KEYS).agg(
        count("*").alias("messages"),
        F.sum(col("deliveries") - 1).alias("redeliveries"),
        *(count_if(flag).alias(flag) for flag in ("no_value", "malformed", "no_time")),
    )
