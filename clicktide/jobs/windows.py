"""Event-time windows that are emitted once, when they close.

A window closes when the maximum event time seen, minus ``delay_ms``, reaches its end. Clicks
that arrive after that are late. For windows that include all late clicks, see ``traffic``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clicktide.functions.times import EXACT_SUM_TYPE, MINUTE_MS, window_end
from clicktide.operators.aggregates import sum_by, count_by
from clicktide.operators.event_time import WATERMARK, is_late
from clicktide.operators.user_logic import (
    Accumulator,
    accumulate_by_key,
    finalize_accumulators,
)
from clicktide.operators.windows import END, WINDOW_START_COL, assign_tumbling_windows
from clicktide.sinks.folders import BatchFolder, empty_dataframe
from clicktide.sinks.tables import counter_table
from clicktide.sources.streams import click_stream, timed_click_stream
from clicktide.sources.tables import CLICK_SCHEMA
from clicktide.streaming.carry import emit_due_rows
from clicktide.streaming.ordered import OrderedBatch, for_each_ordered_batch
from clicktide.streaming.runs import StreamRun, finalize_table

_LATE_CLICKS_SCHEMA = f"{CLICK_SCHEMA}, {END} bigint"


def _route_late_clicks(
    batch: OrderedBatch, window_ms: int, delay_ms: int, late_sink: BatchFolder | None
) -> DataFrame:
    """Return the batch's on-time clicks, writing late clicks to ``late_sink`` if provided."""
    if batch.size == 0:
        return batch.rows
    clicks = batch.marked_late(window_ms, delay_ms)
    if late_sink is not None:
        late_sink.append(batch.cache(clicks).filter("late"), batch.id)
    return clicks.filter("NOT late").select(*batch.rows.columns)


def _amounts(clicks: DataFrame, key: str, window_ms: int, measure: Column) -> DataFrame:
    return assign_tumbling_windows(clicks, window_ms).select(
        key, WINDOW_START_COL, END, measure
    )


def _update_and_close_windows(
    batch: OrderedBatch, measures: DataFrame, delay_ms: int
) -> DataFrame:
    """Add the measures to their open windows, and return the windows that this batch closes."""
    window_keys = measures.columns[:-1]
    return emit_due_rows(
        batch, measures, col(END) + delay_ms, lambda df: sum_by(df, window_keys)
    )


def _publish_closed_windows(
    stream: DataFrame,
    run: StreamRun,
    key: str,
    measure: Column,
    window_ms: int,
    delay_ms: int,
    keep_late: bool,
) -> DataFrame:
    spark = stream.sparkSession
    schema = _amounts(
        empty_dataframe(spark, CLICK_SCHEMA), key, window_ms, measure
    ).schema
    window_sink = BatchFolder(spark, f"{run.output}/windows", schema)
    late_sink = (
        BatchFolder(spark, f"{run.output}/late", _LATE_CLICKS_SCHEMA)
        if keep_late
        else None
    )

    def process_batch(batch: OrderedBatch) -> None:
        on_time = _route_late_clicks(batch, window_ms, delay_ms, late_sink)
        window_sink.append(
            _update_and_close_windows(
                batch, _amounts(on_time, key, window_ms, measure), delay_ms
            ),
            batch.id,
        )

    input_stream = stream if keep_late else stream.select("seq", key, "ts_ms")
    for_each_ordered_batch(input_stream, run, process_batch, waits_for_time=True)
    return window_sink.read()


def count_in_windows(
    spark: SparkSession,
    run: StreamRun,
    window_ms: int = 10 * MINUTE_MS,
    delay_ms: int = 0,
    key: str = "user_id",
    name: str = "clicks",
    keep_late: bool = False,
) -> DataFrame:
    """Append click counts per key and window to ``output/windows`` as windows close.

    Late clicks are dropped, or written with all columns to ``output/late`` if ``keep_late`` is set.
    """
    increment = lit(1).cast("bigint").alias(name)
    stream = timed_click_stream(spark, run)
    return _publish_closed_windows(
        stream, run, key, increment, window_ms, delay_ms, keep_late
    )


def sum_times_in_windows(
    spark: SparkSession,
    run: StreamRun,
    window_ms: int = MINUTE_MS,
    delay_ms: int = 0,
    keep_late: bool = False,
) -> DataFrame:
    """Append the exact sum of click timestamps per user and window, as windows close."""
    timestamp = col("ts_ms").cast(EXACT_SUM_TYPE).alias("ts_sum")
    stream = timed_click_stream(spark, run)
    return _publish_closed_windows(
        stream, run, "user_id", timestamp, window_ms, delay_ms, keep_late
    )


def split_off_late_clicks(
    spark: SparkSession, run: StreamRun, window_ms: int = 100, delay_ms: int = 0
) -> DataFrame:
    """Route each click to either ``output/main`` or ``output/late``, and return the late clicks.

    Each late click includes its window end and the watermark at its arrival.
    """
    main_sink = BatchFolder(spark, f"{run.output}/main", CLICK_SCHEMA)
    late_sink = BatchFolder(
        spark, f"{run.output}/late", f"{_LATE_CLICKS_SCHEMA}, {WATERMARK} bigint"
    )
    is_late_click = is_late(window_ms, delay_ms)
    window_end_ms = window_end(col("ts_ms"), window_ms)

    def process_batch(batch: OrderedBatch) -> None:
        clicks = batch.cache(batch.watermarked())
        batch.meanwhile(
            late_sink.append,
            clicks.filter(is_late_click).withColumn(END, window_end_ms),
        )
        main_sink.append(clicks.filter(~is_late_click), batch.id)

    for_each_ordered_batch(click_stream(spark, run), run, process_batch)
    return late_sink.read()


def correct_with_late_clicks(
    spark: SparkSession,
    run: StreamRun,
    window_ms: int = 10 * MINUTE_MS,
    delay_ms: int = 0,
) -> DataFrame:
    """Publish each user's on-time counts to ``output/counts``, then merge in ``output/late``.

    Each batch updates the table twice, using a separate batch ID for each update, so merging
    the late clicks is idempotent.
    """
    window_keys = ["user_id", WINDOW_START_COL, END]
    schema = f"user_id string, {WINDOW_START_COL} bigint, {END} bigint, on_time_clicks bigint, late_clicks bigint"
    table = counter_table(spark, f"{run.output}/counts", schema, window_keys)
    late_sink = BatchFolder(spark, f"{run.output}/late", _LATE_CLICKS_SCHEMA)

    def process_batch(batch: OrderedBatch) -> None:
        on_time = _route_late_clicks(batch, window_ms, delay_ms, late_sink)
        increments = _amounts(
            on_time, "user_id", window_ms, lit(1).alias("on_time_clicks")
        )
        closed_windows = _update_and_close_windows(batch, increments, delay_ms)
        table.apply(closed_windows.withColumn("late_clicks", lit(0)), 2 * batch.id)
        if batch.size:
            late_clicks = assign_tumbling_windows(
                late_sink.read_batches([batch.id]), window_ms
            )
            late_counts = count_by(late_clicks, window_keys, "late_clicks")
            table.apply(
                late_counts.withColumn("on_time_clicks", lit(0)), 2 * batch.id + 1
            )

    for_each_ordered_batch(
        timed_click_stream(spark, run), run, process_batch, waits_for_time=True
    )
    return finalize_table(table, run).withColumn(
        "clicks", col("on_time_clicks") + col("late_clicks")
    )


def accumulate_in_windows(
    spark: SparkSession,
    run: StreamRun,
    logic: Accumulator,
    window_ms: int = 10 * MINUTE_MS,
    delay_ms: int = 0,
    key: str = "user_id",
) -> DataFrame:
    """Append the result of a user-defined accumulator per key and window, as windows close.

    State between batches is limited to one accumulator per open window. If ``merge`` is defined,
    clicks are pre-aggregated before the shuffle; otherwise they are added in ``seq`` order.
    """
    window_keys = [key, WINDOW_START_COL, END]
    sink = BatchFolder(
        spark,
        run.output,
        f"{key} string, {WINDOW_START_COL} bigint, {END} bigint, {logic.schema}",
    )

    def accumulate(df: DataFrame) -> DataFrame:
        return accumulate_by_key(df, window_keys, logic, order=["seq"])

    def process_batch(batch: OrderedBatch) -> None:
        on_time = assign_tumbling_windows(
            _route_late_clicks(batch, window_ms, delay_ms, None), window_ms
        )
        closed_windows = emit_due_rows(batch, on_time, col(END) + delay_ms, accumulate)
        sink.append(finalize_accumulators(closed_windows, logic), batch.id)

    for_each_ordered_batch(
        timed_click_stream(spark, run), run, process_batch, waits_for_time=True
    )
    return sink.read()


def process_closed_windows(
    spark: SparkSession,
    run: StreamRun,
    summarize: Callable[[DataFrame, int], DataFrame],
    window_ms: int = MINUTE_MS,
    delay_ms: int = 0,
) -> DataFrame:
    """Append ``summarize(clicks, window_ms)`` for the on-time clicks of windows as they close.

    Clicks are buffered until their window closes and then passed together. This lets any batch
    aggregation run as a streaming job, including non-mergeable ones such as a median.
    """
    sink = BatchFolder(
        spark,
        run.output,
        summarize(empty_dataframe(spark, CLICK_SCHEMA), window_ms).schema,
    )
    close_time_ms = window_end(col("ts_ms"), window_ms) + delay_ms

    def process_batch(batch: OrderedBatch) -> None:
        on_time = _route_late_clicks(batch, window_ms, delay_ms, None)
        closed_window_clicks = emit_due_rows(
            batch, on_time, close_time_ms, lambda clicks: clicks
        )
        sink.append(summarize(closed_window_clicks, window_ms), batch.id)

    for_each_ordered_batch(
        timed_click_stream(spark, run), run, process_batch, waits_for_time=True
    )
    return sink.read()
