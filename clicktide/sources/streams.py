"""Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from clicktide import storage
from clicktide.sources.tables import CLICK_SCHEMA, FEED_SCHEMA
from clicktide.streaming.runs import Batch, StreamRun

# By default Spark ignores files over a week older than the newest, which can happen in a backfill.
_MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession,
    run: StreamRun,
    schema: str,
    file_format: str = "parquet",
    source: str | None = None,
) -> DataFrame:
    """Recursively stream each file under the source once. The source may also be a single file."""
    source = source or run.source
    if storage.is_file(spark, source):
        parent_dir, _, file_name = source.rpartition("/")
        source = f"{parent_dir or '.'}/{{{file_name}}}"
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.options(
        recursiveFileLookup=True, maxFileAge=run.max_file_age or _MAX_FILE_AGE
    )
    if run.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", run.files_per_batch)
    return reader.load(source)


def get_batch_files(batch: Batch) -> DataFrame:
    """Return the ``path`` of each file in a ``file_stream`` batch, including files with no rows."""
    # Spark logs a batch's files as JSON lines, periodically compacted with all earlier entries.
    log_path = (
        f"{batch.run.stream_checkpoint}/sources/0/{{{batch.id},{batch.id}.compact}}"
    )
    entries_df = batch.spark.read.schema("path string, batchId bigint").json(log_path)
    return entries_df.filter(col("batchId") == batch.id).select("path")


def click_stream(spark: SparkSession, run: StreamRun) -> DataFrame:
    return file_stream(spark, run, CLICK_SCHEMA)


def timed_click_stream(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Stream clicks with a non-null event time."""
    return click_stream(spark, run).filter(isnotnull("ts_ms"))


def line_stream(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Stream UTF-8 text files as one ``line_text`` row per line."""
    return file_stream(spark, run, "line_text string", "text")


def feed_streams(spark: SparkSession, run: StreamRun, right_source: str) -> DataFrame:
    """Union the run's source with a second feed, tagging each row with its ``side``."""
    left_df = file_stream(spark, run, FEED_SCHEMA).select(
        lit("left").alias("side"), "*"
    )
    right_df = file_stream(spark, run, FEED_SCHEMA, source=right_source).select(
        lit("right"), "*"
    )
    return left_df.union(right_df)
