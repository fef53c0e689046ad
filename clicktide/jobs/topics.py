"""Jobs that consume from and publish to message topics."""

import time
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from clicktide.analytics.topics import (
    PARTITION_KEYS,
    count_blocked_messages,
    latest_times,
    get_start_offsets,
)
from clicktide.functions.text import prefix_with_label, utf8_text
from clicktide.functions.times import SECOND_MS
from clicktide.operators.aggregates import get_max_row_per_key
from clicktide.operators.click_text import (
    get_valid_clicks,
    parse_clicks,
    get_rejected_rows,
)
from clicktide.operators.windows import WINDOW_START_COL, assign_tumbling_windows
from clicktide.sinks.commits import CommitLog
from clicktide.sinks.folders import BATCH_ID_COL, BatchFolder, empty_dataframe
from clicktide.sinks.tables import MergeTable, upsert_table
from clicktide.sources.streams import click_stream
from clicktide.sources.topics import (
    MESSAGE_ID_COLS,
    parse_bootstrap_servers,
    record_stream,
    record_stream_from_offsets,
    read_stored_records,
    to_kafka,
)
from clicktide.streaming.carry import update_counts
from clicktide.streaming.dedupe import deduplicate_messages
from clicktide.streaming.history import TieredHistory
from clicktide.streaming.reports import ReportTable
from clicktide.streaming.runs import (
    Batch,
    StreamRun,
    append_stream,
    for_each_batch,
    start,
)

_MESSAGE_ID_SCHEMA = "topic string, partition_id bigint, msg_offset bigint"


def consume(
    spark: SparkSession, run: StreamRun, topic: str, group: str, label: str = "Kafka"
) -> DataFrame:
    """Write the value of each record consumed from a topic as a labelled line.

    Each consumer group has its own checkpoint and output, in subdirectories named after the
    group. On a broker, a new group starts from the latest offsets.
    """
    run = run.within(f"group-{quote(group, safe='')}")
    lines = (
        record_stream(spark, run, topic, group, start="latest")
        .filter(isnotnull("msg_value"))
        .select(
            "partition_id",
            "msg_offset",
            prefix_with_label(label, utf8_text(col("msg_value"))).alias("line"),
        )
    )
    return append_stream(lines, run)


def publish_users(spark: SparkSession, run: StreamRun, topic: str) -> DataFrame | None:
    """Publish each click's user ID as a keyless message, to a broker or to a folder.

    Folder output is exactly-once and is returned as a DataFrame; broker output is at-least-once.
    """
    messages = (
        click_stream(spark, run)
        .filter(isnotnull("user_id"))
        .select(
            "seq",
            lit(topic).alias("topic"),
            col("user_id").cast("binary").alias("msg_value"),
        )
    )
    if servers := parse_bootstrap_servers(run.output):
        writer = to_kafka(messages).writeStream.format("kafka")
        return start(spark, writer.option("kafka.bootstrap.servers", servers), run)
    return append_stream(messages, run)


def store_messages(
    spark: SparkSession, run: StreamRun, topic: str | None = None
) -> DataFrame:
    """Store messages from one topic or all topics in a table, deduplicating redeliveries."""
    schema = (
        f"{_MESSAGE_ID_SCHEMA}, msg_time timestamp, key_text string, value_text string"
    )
    sink = BatchFolder(spark, run.output, schema)

    def process_batch(batch: Batch) -> None:
        sink.append(
            deduplicate_messages(batch).sortWithinPartitions("msg_offset"), batch.id
        )

    decoded = record_stream(spark, run, topic).select(
        *MESSAGE_ID_COLS,
        "msg_time",
        utf8_text(col("msg_key")).alias("key_text"),
        utf8_text(col("msg_value")).alias("value_text"),
    )
    for_each_batch(decoded, run, process_batch)
    return sink.read()


def consume_from_commits(
    spark: SparkSession,
    run: StreamRun,
    topic: str,
    group: str,
    commit_log: str,
    new_commits: str | None = None,
    now_ms: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Resume a consumer group from its committed offsets, or the latest where it has no commit.

    Messages are written to ``output/messages``. After each batch the group's new offsets are
    appended to ``new_commits`` (default ``output/commits``), which extends the read-only
    ``commit_log``. For a folder source, "latest" is resolved as of ``now_ms``, which defaults to
    the time of the first run. A broker source requires the topic's number of ``partitions``.
    """
    offset_log = CommitLog(spark, commit_log, new_commits or f"{run.output}/commits")
    offset_schema = "partition_id bigint, next_offset bigint"
    # Persist start offsets on the first run so a retried batch does not skip to its own commit.
    start_offsets = BatchFolder(
        spark, run.state_path("starts"), f"{offset_schema}, committed boolean"
    )
    if not start_offsets.has(0):
        now_ms = time.time_ns() // 1_000_000 if now_ms is None else now_ms
        records = read_stored_records(spark, run.source, topic)
        start_offsets.append(
            get_start_offsets(records, offset_log.of(group, topic), now_ms), 0
        )
    start_offset_rows = start_offsets.read().collect()
    committed_partitions = [
        row.partition_id for row in start_offset_rows if row.committed
    ]

    schema = (
        "partition_id bigint, msg_offset bigint, started_from string, value_text string"
    )
    message_sink = BatchFolder(spark, f"{run.output}/messages", schema)
    key_and_order_cols = (["partition_id"], ["next_offset"])
    current_offsets = upsert_table(
        spark, run.state_path("reached"), offset_schema, *key_and_order_cols
    )

    def process_batch(batch: Batch) -> None:
        consumed = message_sink.store(deduplicate_messages(batch), batch.id)
        next_offsets = consumed.selectExpr(
            "partition_id", "msg_offset + 1 AS next_offset"
        )
        next_offsets = next_offsets.union(start_offsets.read().drop("committed"))
        current_offsets.apply(
            get_max_row_per_key(next_offsets, *key_and_order_cols), batch.id
        )
        offset_log.commit(group, topic, current_offsets.read())

    offsets = {row.partition_id: row.next_offset for row in start_offset_rows}
    started_from = when(
        col("partition_id").isin(committed_partitions), "commit"
    ).otherwise("latest")
    stream = record_stream_from_offsets(
        spark, run, topic, group, offsets, partitions
    ).select(
        *MESSAGE_ID_COLS,
        started_from.alias("started_from"),
        utf8_text(col("msg_value")).alias("value_text"),
    )
    for_each_batch(stream, run, process_batch)
    return message_sink.read()


def track_partition_times(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Maintain per-partition watermarks and counts of messages blocked by the slowest partition.

    A partition that appears late can move its topic's watermark backwards, so message
    timestamps are stored too. Each batch reads those after the minimum partition watermark.
    """
    stream = record_stream(spark, run).select(*MESSAGE_ID_COLS, "msg_time").dropna()
    empty_df = empty_dataframe(spark, stream.schema)
    watermark_table = MergeTable(
        spark, run.state_path("latest"), latest_times(empty_df).schema, latest_times
    )
    report = ReportTable(
        spark,
        run,
        count_blocked_messages(empty_df, latest_times(empty_df)).schema,
        PARTITION_KEYS,
    )

    def process_batch(batch: Batch) -> None:
        history = TieredHistory(batch, "times", stream.schema, "msg_time")
        new_messages = batch.cache(batch.rows)
        history.add(new_messages)
        watermark_table.apply(latest_times(new_messages), batch.id)
        watermarks = batch.cache(watermark_table.read())
        min_watermark_us = (
            watermarks.agg(unix_micros(F.min("msg_time"))).first()[0] or 0
        )
        is_after_watermark = col("msg_time") > timestamp_micros(lit(min_watermark_us))
        report.revise(
            count_blocked_messages(
                new_messages.union(history.earlier()).filter(is_after_watermark),
                watermarks,
            ),
            batch.id,
        )

    for_each_batch(stream, run, process_batch)
    return report.read()


def publish_page_views(
    spark: SparkSession,
    run: StreamRun,
    topic: str = "clicks",
    counts_topic: str = "page-views",
    window_ms: int = 10 * SECOND_MS,
) -> DataFrame:
    """Count raw click messages per URL and window, and publish each updated count.

    Messages in ``output/topic`` have the URL and window as a JSON key and the new count as the
    value. Messages that are not valid clicks are written to ``output/quarantine``. Returns the
    compacted view of the topic: the latest value for each key.
    """
    topic_sink = BatchFolder(
        spark, f"{run.output}/topic", "topic string, msg_key binary, msg_value binary"
    )
    quarantine_sink = BatchFolder(
        spark,
        f"{run.output}/quarantine",
        f"{_MESSAGE_ID_SCHEMA}, msg_value binary, reason string",
    )

    def process_batch(batch: Batch) -> None:
        decoded = deduplicate_messages(batch).withColumn(
            "text", utf8_text(col("msg_value"))
        )
        parsed = batch.cache(parse_clicks(decoded, "text").drop("text"))
        batch.meanwhile(quarantine_sink.append, get_rejected_rows(parsed))
        counts = update_counts(
            batch,
            assign_tumbling_windows(get_valid_clicks(parsed), window_ms),
            ["url", WINDOW_START_COL],
        )
        updates = counts.select(
            lit(counts_topic).alias("topic"),
            to_json(struct("url", WINDOW_START_COL)).cast("binary").alias("msg_key"),
            col("after").cast("string").cast("binary").alias("msg_value"),
        )
        topic_sink.append(updates, batch.id)

    for_each_batch(
        record_stream(spark, run, topic).select(*MESSAGE_ID_COLS, "msg_value"),
        run,
        process_batch,
    )
    views = max_by(col("msg_value").cast("string").cast("bigint"), BATCH_ID_COL).alias(
        "views"
    )
    key = from_json(
        col("msg_key").cast("string"), f"url string, {WINDOW_START_COL} bigint"
    )
    latest_counts = (
        topic_sink.read_batches(topic_sink.batch_ids()).groupBy("msg_key").agg(views)
    )
    return latest_counts.withColumn("key", key).select("key.*", "views")
