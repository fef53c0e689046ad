"""Kafka topic sources, backed by a Kafka cluster or a folder of records that simulates one.

A source of the form ``kafka://host:9092,host:9093`` requires Spark's Kafka connector on the
classpath. Any other source is a folder of Parquet files that match ``RECORD_SCHEMA``.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clicktide.sinks.folders import empty_dataframe
from clicktide.sources.streams import file_stream
from clicktide.sources.tables import RECORD_SCHEMA
from clicktide.streaming.runs import StreamRun

MESSAGE_ID_COLS = ("topic", "partition_id", "msg_offset")

_KAFKA_SCHEME = "kafka://"
_ALL_USER_TOPICS = "^(?!__).*"
_LATEST_OFFSET = -1


def parse_bootstrap_servers(uri: str) -> str | None:
    """Return the bootstrap servers of a Kafka URI, or ``None`` for a folder path."""
    return uri.removeprefix(_KAFKA_SCHEME) if uri.startswith(_KAFKA_SCHEME) else None


def consumer_options(
    servers: str, topic: str | None, group_id: str | None, start: str
) -> dict:
    options = {"kafka.bootstrap.servers": servers, "startingOffsets": start}
    options |= {"subscribe": topic} if topic else {"subscribePattern": _ALL_USER_TOPICS}
    return options | ({"kafka.group.id": group_id} if group_id else {})


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from the Kafka connector to ``RECORD_SCHEMA``."""
    return records.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        when(col("timestampType") >= 0, col("timestamp")).alias("msg_time"),
        col("timestampType").alias("time_type"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the columns the Kafka sink expects. The key is optional."""
    renamed = messages.withColumnsRenamed({"msg_key": "key", "msg_value": "value"})
    return renamed.select(
        *(name for name in ("topic", "key", "value") if name in renamed.columns)
    )


def record_stream(
    spark: SparkSession,
    run: StreamRun,
    topic: str | None = None,
    group_id: str | None = None,
    start: str = "earliest",
) -> DataFrame:
    """Stream records from one topic or all topics. Redelivered messages are not deduplicated.

    ``start`` sets Kafka's starting offsets when there is no checkpoint. A folder is read in full.
    """
    if servers := parse_bootstrap_servers(run.source):
        options = consumer_options(servers, topic, group_id, start)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())
    records = file_stream(spark, run, RECORD_SCHEMA)
    return records if topic is None else records.filter(col("topic") == topic)


def format_starting_offsets(
    topic: str, num_partitions: int, offsets: Mapping[int, int]
) -> str:
    """Build the ``startingOffsets`` JSON, defaulting unlisted partitions to the latest offset."""
    return json.dumps(
        {topic: {n: offsets.get(n, _LATEST_OFFSET) for n in range(num_partitions)}}
    )


def build_offset_predicate(offsets: list[tuple[int, int]]) -> str:
    """Build a Parquet pushdown predicate, balanced so it stays shallow with many partitions."""
    if len(offsets) > 1:
        mid = len(offsets) // 2
        return f"({build_offset_predicate(offsets[:mid])} AND {build_offset_predicate(offsets[mid:])})"
    return (
        "(partition_id <> {}L OR msg_offset >= {}L)".format(*offsets[0])
        if offsets
        else "true"
    )


def record_stream_from_offsets(
    spark: SparkSession,
    run: StreamRun,
    topic: str,
    group_id: str,
    offsets: Mapping[int, int],
    num_partitions: int | None,
) -> DataFrame:
    """Stream a topic from the given per-partition offsets without reading earlier records.

    A Kafka source requires ``num_partitions`` and starts unlisted partitions at their latest
    offset. A folder source reads unlisted partitions in full.
    """
    if not parse_bootstrap_servers(run.source):
        return record_stream(spark, run, topic).filter(
            build_offset_predicate(sorted(offsets.items()))
        )
    if num_partitions is None:
        raise ValueError("to resume on a broker, give the topic's number of partitions")
    return record_stream(
        spark,
        run,
        topic,
        group_id,
        format_starting_offsets(topic, num_partitions, offsets),
    )


def read_stored_records(spark: SparkSession, source: str, topic: str) -> DataFrame:
    """Batch-read a topic from a folder. Empty for Kafka, which tracks its own latest offsets."""
    if parse_bootstrap_servers(source):
        return empty_dataframe(spark, RECORD_SCHEMA)
    records = (
        spark.read.schema(RECORD_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(source)
    )
    return records.filter(col("topic") == topic)
