"""Event-time jobs: out-of-order reports, timers and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from clicktide.analytics.journeys import filter_complete_clicks
from clicktide.functions.times import HOUR_MS, MINUTE_MS
from clicktide.functions.urls import BASKET, PAY
from clicktide.operators.changelog import WITHDRAWN
from clicktide.operators.event_time import WATERMARK
from clicktide.sinks.folders import BatchFolder, empty_dataframe
from clicktide.sources.streams import click_stream, timed_click_stream
from clicktide.streaming.carry import emit_due_rows
from clicktide.streaming.dedupe import deduplicate_across_batches
from clicktide.streaming.joins import UnmatchedTable
from clicktide.streaming.ordered import (
    MAX_WATERMARK_MS,
    OrderedBatch,
    for_each_ordered_batch,
)
from clicktide.streaming.reports import ReportTable
from clicktide.streaming.runs import StreamRun


def report_out_of_order(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Append each click that arrives out of event-time order, with its lag behind the watermark."""
    schema = "seq bigint, user_id string, ts_ms bigint, watermark_ms bigint, behind_ms bigint"
    sink = BatchFolder(spark, run.output, schema)

    def process_batch(batch: OrderedBatch) -> None:
        clicks = batch.watermarked().withColumn(
            "behind_ms", col(WATERMARK) - col("ts_ms")
        )
        sink.append(clicks.filter(col("behind_ms") > 0), batch.id)

    for_each_ordered_batch(
        timed_click_stream(spark, run).drop("url"), run, process_batch
    )
    return sink.read()


def fire_click_timers(
    spark: SparkSession, run: StreamRun, timer_delay_ms: int = 10
) -> DataFrame:
    """Append each click with its arrival watermark, plus a user timer ``timer_delay_ms`` later.

    A timer fires in the batch in which event time reaches it. Timers are deduplicated by user
    and time, so each fires once even if a late click registers it again much later.
    """
    schema = (
        "kind string, seq bigint, user_id string, time_ms bigint, watermark_ms bigint"
    )
    sink = BatchFolder(spark, run.output, schema)
    timer_keys = ["user_id", "time_ms"]

    def deduplicate_timers(timers: DataFrame) -> DataFrame:
        return timers.groupBy(*timer_keys).agg(F.min("seq").alias("seq"))

    def process_batch(batch: OrderedBatch) -> None:
        new_timers = batch.rows.select(
            "seq", "user_id", (col("ts_ms") + timer_delay_ms).alias("time_ms")
        )
        due_timers = emit_due_rows(
            batch, new_timers, col("time_ms"), deduplicate_timers
        )
        fired_timers = deduplicate_across_batches(
            batch, due_timers, timer_keys, HOUR_MS
        )

        arrivals = batch.watermarked().withColumnRenamed("ts_ms", "time_ms")
        events = arrivals.withColumn("kind", lit("arrival")).unionByName(
            fired_timers.withColumn("kind", lit("timer")), allowMissingColumns=True
        )
        sink.append(events, batch.id)

    stream = timed_click_stream(spark, run).drop("url")
    for_each_ordered_batch(stream, run, process_batch, waits_for_time=True)
    return sink.read()


def alert_abandoned_baskets(
    spark: SparkSession, run: StreamRun, patience_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Maintain a table of basket views with no payment or repeat view within ``patience_ms``.

    An alert is inserted in the batch in which its timeout expires. A late-arriving payment
    retracts it, whereas ``alerts.publish_alerts`` never revises an alert.
    """
    # Use half-millisecond units to order views before payments within a millisecond. A payment
    # then cancels a view with the same timestamp, but a view does not cancel itself.
    ts_half_ms = 2 * col("ts_ms")
    schema = "user_id string, basket_ts_ms bigint, alert_ts_ms bigint"
    alert_keys = ["user_id", "basket_ts_ms"]
    timers_path = run.state_path("timers")
    timers = UnmatchedTable(
        spark, timers_path, schema, alert_keys, ["user_id"], 2 * patience_ms
    )
    alerts = ReportTable(spark, run, schema, alert_keys)

    def process_batch(batch: OrderedBatch) -> None:
        page = col("page")
        basket_views = batch.rows.filter(page == BASKET).select(
            "user_id",
            col("ts_ms").alias("basket_ts_ms"),
            (col("ts_ms") + patience_ms).alias("alert_ts_ms"),
            (ts_half_ms + 1).alias("from_ms"),
        )
        cancel_events = batch.rows.filter(page.isin(BASKET, PAY)).select(
            "user_id", (ts_half_ms + (page == PAY).cast("int")).alias("at_ms")
        )
        due_ms = col("alert_ts_ms")
        was_due = coalesce(due_ms <= lit(batch.time_before), lit(False))
        is_newly_due = ~was_due & (due_ms <= lit(batch.time_after))
        overdue_changes = empty_dataframe(spark, timers.table.schema)
        if batch.time_after != MAX_WATERMARK_MS:
            timers.update(batch, basket_views.distinct(), cancel_events)
            overdue_changes = timers.table.applied(batch.id).filter(was_due)
        changes = overdue_changes.union(
            timers.table.read(part=lambda df: df.filter(is_newly_due))
        )
        alerts.table.apply(changes.withColumnRenamed("answered", WITHDRAWN), batch.id)

    stream = filter_complete_clicks(click_stream(spark, run)).select(
        "user_id", "page", "ts_ms"
    )
    for_each_ordered_batch(
        stream, run, process_batch, waits_for_time=True, check_order=False
    )
    return alerts.read()
