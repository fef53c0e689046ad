"""Stream-stream joins between a request feed (the run's source) and a reply feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from clicktide.functions.text import format_tuple
from clicktide.functions.times import MINUTE_MS
from clicktide.operators.time_joins import TIME_BUCKET_COL, add_interval_join_buckets
from clicktide.sinks.folders import BatchFolder
from clicktide.sources.streams import feed_streams
from clicktide.streaming.joins import UnmatchedTable, incremental_join
from clicktide.streaming.runs import Batch, StreamRun, finalize_table, for_each_batch


def _select_join_side(batch: Batch, side: str) -> DataFrame:
    return batch.rows.filter(col("side") == side).select(
        "join_key",
        col("seq").alias(f"{side}_seq"),
        col("tag_name").alias(f"{side}_tag"),
        col("ts_ms").alias(f"{side}_ts_ms"),
    )


def join_histories(spark: SparkSession, run: StreamRun, replies: str) -> DataFrame:
    """Join requests to replies on ``join_key`` with no time bound, appending each pair once."""
    schema = (
        "join_key string, left_seq bigint, left_tag string, left_ts_ms bigint, "
        "right_seq bigint, right_tag string, right_ts_ms bigint, line string"
    )
    output = BatchFolder(spark, run.output, schema)
    left_text, right_text = (
        format_tuple(col("join_key"), col(f"{side}_tag"), col(f"{side}_ts_ms"))
        for side in ("left", "right")
    )

    def process_batch(batch: Batch) -> None:
        joined_df = incremental_join(
            batch,
            _select_join_side(batch, "left"),
            _select_join_side(batch, "right"),
            ["join_key"],
        )
        output.append(
            joined_df.withColumn("line", concat_ws(" => ", left_text, right_text)),
            batch.id,
        )

    for_each_batch(feed_streams(spark, run, replies), run, process_batch)
    return output.read()


def join_within(
    spark: SparkSession, run: StreamRun, replies: str, within_ms: int = MINUTE_MS
) -> DataFrame:
    """Append the interval join of requests to same-key replies up to ``within_ms`` later."""
    schema = (
        "join_key string, left_seq bigint, right_seq bigint, "
        "left_tag string, right_tag string, lag_ms bigint"
    )
    output = BatchFolder(spark, run.output, schema)

    def process_batch(batch: Batch) -> None:
        sides = add_interval_join_buckets(
            _select_join_side(batch, "left"),
            _select_join_side(batch, "right"),
            within_ms,
        )
        joined_df = incremental_join(
            batch, *sides, ["join_key", TIME_BUCKET_COL]
        ).withColumn("lag_ms", col("right_ts_ms") - col("left_ts_ms"))
        output.append(joined_df.filter(col("lag_ms").between(0, within_ms)), batch.id)

    for_each_batch(feed_streams(spark, run, replies), run, process_batch)
    return output.read()


def report_timeouts(
    spark: SparkSession, run: StreamRun, replies: str, within_ms: int = MINUTE_MS
) -> DataFrame:
    """Maintain a table of the requests and replies that have no match within ``within_ms``.

    A row is deleted when its match arrives, no matter how late.
    """
    schema = "side string, seq bigint, join_key string, tag_name string, ts_ms bigint"
    id_cols = ["side", "seq"]
    join_keys = ["join_key", "side"]
    unmatched = UnmatchedTable(spark, run.output, schema, id_cols, join_keys, within_ms)
    is_request = col("side") == "left"

    def process_batch(batch: Batch) -> None:
        lookback_ms = when(is_request, 0).otherwise(within_ms)
        candidates_df = batch.rows.select(
            "join_key",
            when(is_request, "right").otherwise("left").alias("side"),
            col("ts_ms").alias("at_ms"),
        )
        pending_df = batch.rows.withColumn("from_ms", col("ts_ms") - lookback_ms)
        unmatched.update(batch, pending_df, candidates_df)

    for_each_batch(feed_streams(spark, run, replies), run, process_batch)
    return finalize_table(unmatched.table, run, *UnmatchedTable.INTERNAL_COLUMNS)
