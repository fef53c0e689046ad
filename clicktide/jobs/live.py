"""Low-latency jobs whose watermark, usually Spark's built-in one, only advances between batches.

Batch boundaries therefore determine whether a late row is included, so results may differ
between runs. In exchange, input may arrive out of order, clicks are not sorted, and old state
is evicted. For deterministic results, use the jobs in the other modules.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    timestamp_millis,
    unix_millis,
    window,
    zeroifnull,
)

from clicktide import storage
from clicktide.functions.times import DAY_MS, MINUTE_MS, SECOND_MS
from clicktide.functions.urls import SHOP_PAGES, page
from clicktide.operators.skew import Salting
from clicktide.operators.time_joins import TIME_BUCKET_COL, add_interval_join_buckets
from clicktide.operators.windows import (
    END,
    SESSION_END_COL,
    SESSION_START_COL,
    WINDOW_START_COL,
    merge_sessions,
    build_partial_sessions,
)
from clicktide.sinks.folders import BatchFolder
from clicktide.sources.streams import click_stream, file_stream, timed_click_stream
from clicktide.sources.tables import CLICK_SCHEMA, FEED_SCHEMA
from clicktide.streaming.carry import read_buffer, write_buffer
from clicktide.streaming.ordered import (
    MAX_WATERMARK_MS,
    OrderedBatch,
    for_each_ordered_batch,
)
from clicktide.streaming.runs import Batch, StreamRun, append_stream, for_each_result
from clicktide.streaming.silence import InactivityMonitor

# Spark's watermark starts at the Unix epoch and drops earlier rows, so shift times 100 years ahead.
_SHIFT_MS = 36_525 * DAY_MS

# Keeping a row in the state store costs far more than comparing it, so few should span two buckets.
_SPANS_PER_SLOT = 10


def _with_shifted_watermark(
    stream: DataFrame, delay_ms: int, time_col: str = "event_time"
) -> DataFrame:
    timestamped_df = stream.filter(isnotnull("ts_ms"))
    shifted_df = timestamped_df.withColumn(
        time_col, timestamp_millis(col("ts_ms") + _SHIFT_MS)
    )
    return shifted_df.withWatermark(time_col, f"{delay_ms} milliseconds")


def _shifted_window(window_ms: int) -> Column:
    duration = f"{window_ms} milliseconds"
    return window(
        "event_time", duration, duration, f"{_SHIFT_MS % window_ms} milliseconds"
    )


def _to_unshifted_ms(time_col: str) -> Column:
    return unix_millis(time_col) - _SHIFT_MS


def live_page_views(
    spark: SparkSession,
    run: StreamRun,
    window_ms: int = 10 * SECOND_MS,
    delay_ms: int = 0,
) -> DataFrame:
    """Append view counts per URL and tumbling window as the watermark closes each window.

    At end of input, any open windows are flushed by reading them from the state store.
    """
    output = BatchFolder(
        spark,
        run.output,
        f"url string, {WINDOW_START_COL} bigint, {END} bigint, views bigint",
    )

    def write_counts(counts_df: DataFrame, batch_id: int) -> None:
        bounds = {
            WINDOW_START_COL: _to_unshifted_ms("window.start"),
            END: _to_unshifted_ms("window.end"),
        }
        output.append(
            counts_df.withColumns(bounds).withColumnRenamed("count", "views"), batch_id
        )

    def process_batch(batch: Batch) -> None:
        if storage.exists(spark, output.batch_path(MAX_WATERMARK_MS)):
            raise ValueError("more input arrived after the end of input was declared")
        write_counts(batch.rows, batch.id)

    clicks_df = _with_shifted_watermark(click_stream(spark, run), delay_ms)
    for_each_result(
        clicks_df.groupBy("url", _shifted_window(window_ms)).count(),
        run,
        "append",
        process_batch,
    )
    if run.end_of_input and output.batch_ids():
        open_windows_df = spark.read.format("statestore").load(run.stream_checkpoint)
        write_counts(open_windows_df.select("key.*", "value.*"), MAX_WATERMARK_MS)
    return output.read()


def live_sessions(
    spark: SparkSession,
    run: StreamRun,
    gap_ms: int = MINUTE_MS,
    delay_ms: int = MINUTE_MS,
) -> DataFrame:
    """Append each user session to ``output/sessions`` once the watermark passes its end.

    A click at or before the watermark could belong to a session that was already emitted, so it
    goes to ``output/late`` and a user's sessions never overlap. End of input closes all sessions.
    """
    schema = f"user_id string, {SESSION_START_COL} bigint, {SESSION_END_COL} bigint, clicks bigint"
    session_output = BatchFolder(spark, f"{run.output}/sessions", schema)
    late_output = BatchFolder(spark, f"{run.output}/late", CLICK_SCHEMA)
    count_agg = count("*").alias("clicks")
    sum_agg = F.sum("clicks").alias("clicks")

    def process_batch(batch: OrderedBatch) -> None:
        is_late = coalesce(
            col("ts_ms") + delay_ms <= lit(batch.time_before), lit(False)
        )
        batch.meanwhile(late_output.append, batch.rows.filter(is_late))
        new_sessions_df = build_partial_sessions(
            batch.rows.filter(~is_late), ["user_id"], gap_ms, count_agg
        )
        partial_sessions_df = batch.cache(
            new_sessions_df.union(
                read_buffer(batch.spark, run, schema, before=batch.id)
            )
        )
        merged_df = batch.cache(
            merge_sessions(partial_sessions_df, ["user_id"], sum_agg)
        )
        is_closed = col(SESSION_END_COL) + delay_ms <= lit(batch.time_after)
        write_buffer(batch, merged_df.filter(~is_closed))
        session_output.append(merged_df.filter(is_closed), batch.id)

    stream = timed_click_stream(spark, run)
    for_each_ordered_batch(
        stream, run, process_batch, waits_for_time=True, check_order=False
    )
    return session_output.read()


def _prepare_join_side(feed_df: DataFrame, side: str, delay_ms: int) -> DataFrame:
    watermarked_df = _with_shifted_watermark(
        feed_df.dropna(subset=["join_key"]), delay_ms, f"{side}_time"
    )
    return watermarked_df.selectExpr(
        "join_key", f"seq AS {side}_seq", f"ts_ms AS {side}_ts_ms", f"{side}_time"
    )


def live_replies(
    spark: SparkSession,
    run: StreamRun,
    replies: str,
    within_ms: int = MINUTE_MS,
    delay_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Interval-join requests to replies up to ``within_ms`` later, evicting old state.

    The time bucket is part of the join key, so a hot key moves across state partitions over time.
    Hot keys in the backlog are also salted in all future buckets. The state store keys rows by
    salt, so the salting plan is computed on the first run and saved with the checkpoint.
    A pair is appended when its second row arrives, so nothing is flushed at end of input.
    """
    sources = {"left": run.source, "right": replies}
    plan_path = run.state_path("salting")
    if not storage.exists(spark, plan_path):
        reader = spark.read.schema(FEED_SCHEMA).option("recursiveFileLookup", True)
        backlog = (
            reader.parquet(source).dropna(subset="join_key")
            for source in sources.values()
        )
        storage.write_json(
            spark, plan_path, Salting.measure(["join_key"], *backlog).grids
        )
    salt_grids = {
        int(key): tuple(grid)
        for key, grid in storage.read_json(spark, plan_path).items()
    }
    salting = Salting(("join_key",), salt_grids)

    feeds = (
        _prepare_join_side(
            file_stream(spark, run, FEED_SCHEMA, source=source), side, delay_ms
        )
        for side, source in sources.items()
    )
    left_df, right_df = add_interval_join_buckets(*feeds, within_ms, _SPANS_PER_SLOT)
    join_conditions = [
        f"l.{name} = r.{name}" for name in (*salting.join_columns, TIME_BUCKET_COL)
    ] + [
        "right_time >= left_time",
        f"right_time <= left_time + INTERVAL {within_ms} MILLISECONDS",
    ]
    joined_df = (
        salting.left(left_df)
        .alias("l")
        .join(salting.right(right_df).alias("r"), expr(" AND ".join(join_conditions)))
        .selectExpr(
            "l.join_key", "left_seq", "right_seq", "right_ts_ms - left_ts_ms AS lag_ms"
        )
    )
    return append_stream(joined_df, run)


def alert_silent_pages(
    spark: SparkSession,
    run: StreamRun,
    silence_minutes: int = 15,
    delay_ms: int = MINUTE_MS,
) -> DataFrame:
    """Append an alert when a shop page has no views for ``silence_minutes`` full minutes.

    Each page's inactivity timer starts at the stream's earliest minute, so pages that are never
    viewed also alert. Clicks are pre-aggregated by minute in the JVM, so the Python timers
    receive one row per page and minute regardless of traffic.
    """
    if run.end_of_input:
        raise ValueError(
            "after an end of input every page would be silent; this job takes none"
        )
    pages = lit(list(SHOP_PAGES))
    # Bit n represents the n-th page. Bit 0 covers all others, which still advance the watermark.
    page_bit = expr("shiftleft(1, int(page_no))")
    alerts_df = (
        _with_shifted_watermark(click_stream(spark, run), delay_ms)
        .withColumn("page_no", zeroifnull(array_position(pages, page(col("url")))))
        .groupBy(_shifted_window(MINUTE_MS))
        .agg(bit_or(page_bit).alias("viewed"))
        .select("*", posexplode(pages).alias("index", "page"))
        .withColumn("is_active", bit_get("viewed", col("index") + 1) == 1)
        .withColumns(
            {
                WINDOW_START_COL: unix_millis("window.start"),
                END: unix_millis("window.end"),
            }
        )
        .groupBy("page")
        .transformWithState(
            InactivityMonitor(silence_minutes * MINUTE_MS),
            InactivityMonitor.SCHEMA,
            "Append",
            "EventTime",
        )
        .selectExpr(
            "key AS page",
            f"since_ms - {_SHIFT_MS} AS silent_since_ms",
            f"alert_ms - {_SHIFT_MS} AS alert_ts_ms",
        )
    )
    return append_stream(alerts_df, run)
