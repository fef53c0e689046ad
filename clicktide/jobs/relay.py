"""Stateless jobs that copy, filter or redistribute a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clicktide.functions.text import format_event, prefix_with_label
from clicktide.operators.lanes import (
    random_partition_id,
    hash_partition_id,
    round_robin_partition_id,
)
from clicktide.sinks.folders import BatchFolder
from clicktide.sources.streams import click_stream, line_stream
from clicktide.sources.tables import CLICK_SCHEMA
from clicktide.sources.text_files import escape_line
from clicktide.streaming.runs import Batch, StreamRun, for_each_batch


def copy_lines(spark: SparkSession, run: StreamRun, label: str = "") -> DataFrame:
    """Copy every line from one directory of text files to another without parsing."""
    output = BatchFolder(spark, run.output, "line_text string", "text")
    line = escape_line(prefix_with_label(label, col("line_text"))).alias("line_text")
    stream = line_stream(spark, run)
    for_each_batch(
        stream, run, lambda batch: output.append(batch.rows.select(line), batch.id)
    )
    return output.read()


def follow_user(
    spark: SparkSession, run: StreamRun, user_id: str, label: str = "Filter"
) -> DataFrame:
    """Write one user's clicks as labelled lines.

    The text goes to ``output/text``. ``output/records`` stores the same lines with their
    ``seq``, and keeps a line intact even if its URL contains a line break.
    """
    record_output = BatchFolder(
        spark, f"{run.output}/records", "seq bigint, line string"
    )
    text_output = BatchFolder(spark, f"{run.output}/text", "line string", "text")

    def process_batch(batch: Batch) -> None:
        text_output.append(record_output.store(batch.rows, batch.id), batch.id)

    line = prefix_with_label(
        label, format_event(col("user_id"), col("url"), col("ts_ms"))
    )
    user_clicks_df = click_stream(spark, run).filter(col("user_id") == user_id)
    for_each_batch(user_clicks_df.select("seq", line.alias("line")), run, process_batch)
    return record_output.read()


def redistribute(spark: SparkSession, run: StreamRun, lanes: int = 4) -> DataFrame:
    """Fan out clicks to three outputs with user-hash, random and round-robin partitioning.

    Each ``lane`` is a partition directory that any task can write to. There is no shuffle, so
    a hot user's partition is written by all the tasks that read that user's clicks.
    """
    outputs = {
        branch: BatchFolder(
            spark,
            f"{run.output}/{branch}",
            f"{CLICK_SCHEMA}, lane int",
            partition_by=["lane"],
        )
        for branch in ("by_user", "random", "even")
    }

    def process_batch(batch: Batch) -> None:
        partition_exprs = {
            "by_user": hash_partition_id("user_id", lanes),
            "random": random_partition_id("seq", lanes),
            "even": round_robin_partition_id(lanes, first_lane=batch.id),
        }
        clicks_df = batch.cache(batch.rows)
        for branch, partition_expr in partition_exprs.items():
            batch.meanwhile(
                outputs[branch].append, clicks_df.withColumn("lane", partition_expr)
            )

    for_each_batch(click_stream(spark, run), run, process_batch)
    by_user_df, random_df, round_robin_df = (
        output.read().select(lit(branch).alias("branch"), "*")
        for branch, output in outputs.items()
    )
    return by_user_df.union(random_df).union(round_robin_df)
