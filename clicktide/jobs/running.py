"""Running counts, means and top users over the click stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from clicktide.functions.times import EXACT_SUM_TYPE, div, time_text
from clicktide.operators.aggregates import get_max_row_per_key
from clicktide.operators.timeline import Timeline, highest
from clicktide.sinks.folders import BatchFolder
from clicktide.sinks.tables import upsert_table
from clicktide.sources.streams import click_stream, timed_click_stream
from clicktide.streaming.carry import running_totals
from clicktide.streaming.ordered import OrderedBatch, for_each_ordered_batch
from clicktide.streaming.runs import Batch, StreamRun, finalize_table, for_each_result


def running_counts(
    spark: SparkSession,
    run: StreamRun,
    key: str = "user_id",
    name: str = "clicks_so_far",
    after_write: Callable[[int], None] | None = None,
) -> DataFrame:
    """For each click, append the running click count of its user or URL.

    ``after_write`` is called with the batch ID after that batch's output is written.
    """
    output = BatchFolder(spark, run.output, f"seq bigint, {key} string, {name} bigint")

    def process_batch(batch: OrderedBatch) -> None:
        output.append(running_totals(batch, [key], **{name: lit(1)}), batch.id)
        if after_write:
            after_write(batch.id)

    for_each_ordered_batch(
        click_stream(spark, run).select("seq", key), run, process_batch
    )
    return output.read()


def periodic_mean_times(
    spark: SparkSession, run: StreamRun, every: int = 5
) -> DataFrame:
    """On every n-th click by a user, append the running mean of their click timestamps."""
    schema = "user_id string, click_no bigint, seq bigint, mean_ts_ms bigint, mean_time string"
    output = BatchFolder(spark, run.output, schema)

    def process_batch(batch: OrderedBatch) -> None:
        ts_sum = col("ts_ms").cast(EXACT_SUM_TYPE)
        means_df = (
            running_totals(batch, ["user_id"], click_no=lit(1), ts_sum=ts_sum)
            .filter(col("click_no") % every == 0)
            .withColumn("mean_ts_ms", div(col("ts_sum"), col("click_no")))
            .withColumn("mean_time", time_text(col("mean_ts_ms")))
        )
        output.append(means_df, batch.id)

    for_each_ordered_batch(
        timed_click_stream(spark, run).drop("url"), run, process_batch
    )
    return output.read()


def leader_history(spark: SparkSession, run: StreamRun) -> DataFrame:
    """For each click, append the user with the most clicks so far.

    Each click produces a ``(count, seq)`` pair for its user, and the leader is the running
    maximum of those pairs. Ties therefore go to the user who reached the count last.
    """
    output = BatchFolder(
        spark, run.output, "seq bigint, top_user_id string, top_clicks bigint"
    )
    leader_table = upsert_table(
        spark, run.state_path("leader"), "user_id string, clicks bigint", keys=[]
    )

    def process_batch(batch: OrderedBatch) -> None:
        counts_df = running_totals(batch, ["user_id"], clicks=lit(1))
        previous_leader_df = leader_table.read(before=batch.id)
        candidates_df = batch.cache(
            counts_df.unionByName(previous_leader_df, allowMissingColumns=True)
        )
        batch.meanwhile(
            leader_table.apply,
            get_max_row_per_key(candidates_df, [], ["clicks", "seq"]),
        )
        history_df = (
            Timeline.of(candidates_df, [], ["seq"], batch.cuts([]))
            .scan(top=highest(struct("clicks", "seq", "user_id")))
            .rows.filter(isnotnull("seq"))
            .selectExpr("seq", "top.user_id AS top_user_id", "top.clicks AS top_clicks")
        )
        output.append(history_df, batch.id)

    for_each_ordered_batch(
        click_stream(spark, run).select("seq", "user_id"), run, process_batch
    )
    return output.read()


def current_leader(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Maintain a single-row table with the most active user, breaking ties by latest click.

    Counts only increase, so the new leader is either the previous one or a user updated in this batch.
    """
    rank_cols = ["clicks", "last_seq"]
    counts_df = (
        click_stream(spark, run)
        .groupBy("user_id")
        .agg(count("*").alias("clicks"), F.max("seq").alias("last_seq"))
    )
    leader_table = upsert_table(
        spark, run.output, counts_df.schema, keys=[], version=rank_cols
    )

    def process_batch(batch: Batch) -> None:
        leader_table.apply(get_max_row_per_key(batch.rows, [], rank_cols), batch.id)

    for_each_result(counts_df, run, "update", process_batch)
    return finalize_table(leader_table, run)
