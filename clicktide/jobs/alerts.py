"""Append-only alerts, emitted once as soon as event time passes their deadline.

An alert is triggered by the first click with a timestamp after its ``due_ms`` and is evaluated
on the clicks that arrived before that one. A click therefore counts toward an alert if and only
if its ``known_ms`` (the watermark just after it arrived) is at most ``due_ms``. Results are
independent of micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, isnull, lit, sequence, when

from clicktide.analytics.journeys import filter_complete_clicks
from clicktide.functions.times import MINUTE_MS, window_end
from clicktide.functions.urls import BASKET, PAY
from clicktide.operators.aggregates import sum_by
from clicktide.operators.event_time import WATERMARK, advances_watermark
from clicktide.operators.time_joins import as_of_join
from clicktide.operators.timeline import Timeline, lowest
from clicktide.sinks.folders import BatchFolder
from clicktide.sources.streams import click_stream
from clicktide.streaming.carry import merge_with_buffer
from clicktide.streaming.ordered import OrderedBatch, for_each_ordered_batch
from clicktide.streaming.runs import StreamRun


def publish_alerts(
    spark: SparkSession,
    run: StreamRun,
    least_views: int = 5,
    lookback_minutes: int = 10,
    patience_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Append traffic spike and abandoned basket alerts in the micro-batch that triggers them.

    A ``spike`` alert fires when a URL has at least ``least_views`` views in a minute, and more
    than in the previous ``lookback_minutes`` combined. A ``basket`` alert fires when a user's
    basket view is not followed by a payment or another basket view within ``patience_ms``.
    Incomplete clicks are ignored.
    """
    if run.end_of_input:
        raise ValueError(
            "only a click can decide an alert, so this job takes no end of input"
        )
    schema = "kind string, subject string, due_ms bigint, fired_seq bigint"
    output = BatchFolder(spark, run.output, schema)

    def process_batch(batch: OrderedBatch) -> None:
        clicks = batch.cache(batch.watermarked())
        arrivals = clicks.withColumn("known_ms", greatest("ts_ms", WATERMARK))
        spikes = _detect_spikes(
            batch, arrivals, least_views, lookback_minutes * MINUTE_MS
        )
        alerts = batch.cache(
            spikes.union(_detect_abandoned_baskets(batch, arrivals, patience_ms))
        )
        triggers = clicks.filter(advances_watermark()).selectExpr(
            "ts_ms - 1 AS due_ms", "seq AS fired_seq"
        )
        output.append(
            as_of_join(alerts, triggers, [], "due_ms", "fired_seq", forward=True),
            batch.id,
        )

    for_each_ordered_batch(
        filter_complete_clicks(click_stream(spark, run)), run, process_batch
    )
    return output.read()


def _is_past_due(due_ms: Column, watermark_ms: int | None) -> Column:
    return lit(False) if watermark_ms is None else due_ms < watermark_ms


def _is_due_in_batch(batch: OrderedBatch, due_ms: Column) -> Column:
    return _is_past_due(due_ms, batch.time_after) & ~_is_past_due(
        due_ms, batch.time_before
    )


def _detect_spikes(
    batch: OrderedBatch, clicks: DataFrame, least: int, lookback_ms: int
) -> DataFrame:
    """Return the spike alerts due in this batch.

    State holds view counts per URL, event minute and ``known_ms`` minute. Each minute is keyed
    by its last millisecond, which is also its alert deadline.
    """
    minute = col("minute")
    known_minute = col("known")
    minute_keys = (
        window_end(col(ts_col), MINUTE_MS) - 1 for ts_col in ("ts_ms", "known_ms")
    )
    views = clicks.select("url", *minute_keys, lit(1)).toDF(
        "url", "minute", "known", "views"
    )
    views = merge_with_buffer(
        batch,
        views.filter(known_minute <= minute + lookback_ms),
        lambda df: sum_by(df, ["url", "minute", "known"]),
        keep=~_is_past_due(minute + lookback_ms, batch.time_after),
        name="views",
    )
    is_candidate = (known_minute == minute) & (col("views") >= least)
    prior_minutes = explode(
        sequence(minute - lookback_ms, minute - MINUTE_MS, lit(MINUTE_MS))
    )
    on_time_views = when(known_minute <= col("due_ms"), col("views")).otherwise(0)
    return (
        views.filter(is_candidate & _is_due_in_batch(batch, minute))
        .select("url", "minute", "views", prior_minutes)
        .toDF("url", "due_ms", "peak", "minute")
        .join(views, ["url", "minute"], "left")
        .groupBy("url", "due_ms", "peak")
        .agg(F.sum(on_time_views).alias("prior"))
        .filter("peak > prior")
        .selectExpr("'spike' AS kind", "url AS subject", "due_ms")
    )


def _detect_abandoned_baskets(
    batch: OrderedBatch, clicks: DataFrame, patience_ms: int
) -> DataFrame:
    """Return the abandoned basket alerts due in this batch.

    A basket view raises an alert if it arrived by its deadline and no later basket view or
    payment from the same user arrived by then.
    """
    # A payment sorts after a basket view with the same timestamp, so it cancels that alert.
    order_by = ["ts_ms", "is_payment"]
    due_ms = col("ts_ms") + patience_ms
    is_payment = (col("page") == PAY).cast("int").alias("is_payment")
    checkout_events = clicks.filter(col("page").isin(BASKET, PAY))
    checkout_events = merge_with_buffer(
        batch,
        checkout_events.select("user_id", "ts_ms", is_payment, "known_ms"),
        lambda df: df.groupBy("user_id", *order_by).agg(
            F.min("known_ms").alias("known_ms")
        ),
        keep=~_is_past_due(due_ms, batch.time_after),
        name="baskets",
    )
    return (
        Timeline.of(checkout_events, ["user_id"], order_by)
        .reversed()
        .scan(cancelled_ms=lowest("known_ms").before())
        .rows.filter((col("is_payment") == 0) & _is_due_in_batch(batch, due_ms))
        .filter(col("known_ms") <= due_ms)
        .filter(isnull("cancelled_ms") | (col("cancelled_ms") > due_ms))
        .select(lit("basket"), "user_id", due_ms)
    )
