"""Click ingestion jobs: loading, compaction, parsing, backfill and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from clicktide import storage
from clicktide.functions.times import HOUR_MS, utc_date
from clicktide.operators.click_text import (
    CLICK_FIELDS,
    OK,
    get_valid_clicks,
    parse_clicks,
    get_rejected_rows,
)
from clicktide.sinks.dated import DATE_COL, DatePartitionedTable
from clicktide.sinks.folders import BatchFolder
from clicktide.sources.footers import validate_file_schemas
from clicktide.sources.streams import click_stream, get_batch_files
from clicktide.sources.tables import CLICK_SCHEMA, LINE_SCHEMA
from clicktide.sources.text_files import read_lines
from clicktide.streaming.dedupe import deduplicate_across_batches
from clicktide.streaming.ordered import OrderedBatch, for_each_ordered_batch
from clicktide.streaming.runs import Batch, StreamRun, for_each_batch


def load_clicks(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Append new clicks to a table partitioned by UTC date, with event and ingestion time."""
    schema = (
        f"{CLICK_SCHEMA}, event_time timestamp, event_date date, ingested_ms bigint"
    )
    table = BatchFolder(spark, run.output, schema, partition_by=["event_date"])

    def process_batch(batch: Batch) -> None:
        validate_file_schemas(get_batch_files(batch), CLICK_SCHEMA)
        table.append(batch.rows, batch.id)

    stream = click_stream(spark, run).select(
        "*",
        timestamp_millis("ts_ms").alias("event_time"),
        utc_date(col("ts_ms")).alias("event_date"),
        unix_millis(current_timestamp()).alias("ingested_ms"),
    )
    for_each_batch(stream, run, process_batch)
    return table.read()


def compact_clicks(
    spark: SparkSession,
    run: StreamRun,
    file_rows: int = 1_000_000,
    every_batches: int = 100,
) -> DataFrame:
    """Append clicks to ``output/appended``, and compact them by UTC date into ``output/table``.

    Compaction runs every ``every_batches`` batches and when the job stops, and rewrites only
    the date partitions with new clicks. Each file has at most ``file_rows`` rows. Returns the
    table with the ``file_path`` of each row.
    """
    schema = f"{CLICK_SCHEMA}, {DATE_COL} date"
    staging = BatchFolder(spark, f"{run.output}/appended", schema)
    table = DatePartitionedTable(spark, f"{run.output}/table", schema, file_rows)

    def process_batch(batch: Batch) -> None:
        staging.append(
            batch.rows.withColumn(DATE_COL, utc_date(col("ts_ms"))), batch.id
        )
        if (batch.id + 1) % every_batches == 0:
            table.compact(staging)

    for_each_batch(click_stream(spark, run), run, process_batch)
    table.compact(staging)
    return table.read().select("*", "_metadata.file_path")


def drop_resent_clicks(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Append deduplicated clicks, keeping first arrivals and all clicks with a null timestamp."""
    table = BatchFolder(spark, run.output, CLICK_SCHEMA)

    def process_batch(batch: OrderedBatch) -> None:
        has_timestamp = isnotnull("ts_ms")
        deduped_df = (
            batch.rows.filter(has_timestamp)
            .groupBy(*CLICK_FIELDS)
            .agg(F.min("seq").alias("seq"))
        )
        new_df = deduplicate_across_batches(batch, deduped_df, CLICK_FIELDS, HOUR_MS)
        table.append(new_df.unionByName(batch.rows.filter(~has_timestamp)), batch.id)

    for_each_ordered_batch(click_stream(spark, run), run, process_batch)
    return table.read()


def _parse_and_materialize(lines_df: DataFrame, stages: storage.Stages) -> DataFrame:
    """Parse lines and materialize the result, keeping the raw text only for rejected lines."""
    rejected_text = when(col("verdict") != OK, col("line_text"))
    return stages.store(
        parse_clicks(lines_df, "line_text").withColumn("line_text", rejected_text)
    )


def parse_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse a directory of raw click files into ``output/clicks`` and ``output/quarantine``."""
    with storage.Stages("parsed") as stages:
        parsed_df = _parse_and_materialize(read_lines(spark, source), stages)
        clicks_df = get_valid_clicks(parsed_df).select("file_name", *CLICK_FIELDS)
        clicks_df.write.parquet(f"{output}/clicks")
        get_rejected_rows(parsed_df).write.parquet(f"{output}/quarantine")
    return spark.read.schema(clicks_df.schema).parquet(f"{output}/clicks")


def backfill(
    spark: SparkSession, click_log: str, click_lines: str, output: str
) -> DataFrame:
    """Merge raw lines into ``output/clicks``, inserting only the missing clicks.

    The table is initialized from the click log. Lines that fail to parse go to
    ``output/quarantine``. The merge is idempotent for both outputs.
    """
    schema = "origin string, source_id bigint, user_id string, url string, ts_ms bigint"
    table = BatchFolder(spark, f"{output}/clicks", schema)
    quarantine = BatchFolder(
        spark, f"{output}/quarantine", f"{LINE_SCHEMA}, reason string"
    )

    log_df = spark.read.schema(CLICK_SCHEMA).parquet(click_log)
    table.append(log_df.withColumns({"origin": lit("log"), "source_id": col("seq")}), 0)
    merge_batch_id = table.batch_ids()[-1] + 1

    with storage.Stages("parsed") as stages:
        parsed_df = _parse_and_materialize(
            spark.read.schema(LINE_SCHEMA).parquet(click_lines), stages
        )
        rejected_df = get_rejected_rows(parsed_df).join(
            quarantine.read(), ["file_name", "line_id"], "left_anti"
        )
        quarantine.append(rejected_df, len(quarantine.batch_ids()))

        deduped_df = (
            get_valid_clicks(parsed_df)
            .groupBy(*CLICK_FIELDS)
            .agg(F.min("line_id").alias("source_id"))
        )
        existing_df = table.read().select(*CLICK_FIELDS).distinct()
        missing_df = deduped_df.join(existing_df, list(CLICK_FIELDS), "left_anti")
        table.append(missing_df.withColumn("origin", lit("file")), merge_batch_id)
    return table.read()
