"""Traffic tables that include every click, regardless of how late it arrives.

Each batch is aggregated and merged into a stored table, so no window state is held in memory
and input may arrive in any order. Reports derived from the aggregates, such as top-k rankings,
are recomputed in the same batch for the affected windows.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_union_agg, isnotnull

from clicktide.analytics import traffic
from clicktide.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS, utc_clock_ms
from clicktide.operators.aggregates import sum_by, count_by
from clicktide.operators.sizing import create_aggregation_session
from clicktide.operators.windows import (
    END,
    WINDOW_START_COL,
    merge_sessions,
    pane_ms,
    build_partial_sessions,
    sliding,
    assign_tumbling_windows,
)
from clicktide.sinks.tables import MergeTable, counter_table
from clicktide.sources.streams import click_stream, file_stream, timed_click_stream
from clicktide.sources.tables import CLICK_SCHEMA, EVENTS
from clicktide.streaming.reports import UpdateScope, maintain_report
from clicktide.streaming.runs import (
    Batch,
    StreamRun,
    finalize_table,
    for_each_batch,
    merge_stream_into_table,
)

_SLIDE_MS = 20 * MINUTE_MS
_DASHBOARD_RESOLUTIONS_MS = (10 * SECOND_MS, MINUTE_MS, 10 * MINUTE_MS, HOUR_MS)


def _maintain_count_report(
    stream: DataFrame,
    run: StreamRun,
    group_cols: Sequence[str],
    window_ms: int,
    build_report: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    reach: UpdateScope,
) -> DataFrame:
    """Maintain ``views`` per ``group_cols`` and tumbling window, and a report derived from them."""
    window_keys = [*group_cols, WINDOW_START_COL, END]
    windowed = assign_tumbling_windows(stream, window_ms).select(*window_keys)
    schema = count_by(windowed, window_keys, "views").schema
    counts = counter_table(
        stream.sparkSession, run.state_path("counts"), schema, window_keys
    )

    def aggregate_batch(batch: Batch) -> DataFrame:
        return count_by(batch.rows, window_keys, "views")

    return maintain_report(
        windowed, run, counts, aggregate_batch, build_report, keys, reach
    )


def _read_clicks_with_url(spark: SparkSession, run: StreamRun) -> DataFrame:
    return timed_click_stream(spark, run).filter(isnotnull("url"))


def page_views(
    spark: SparkSession, run: StreamRun, window_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Maintain a table of views per URL and window."""
    window_keys = ["url", WINDOW_START_COL, END]
    windowed = assign_tumbling_windows(click_stream(spark, run), window_ms).select(
        *window_keys
    )
    table = counter_table(
        spark, run.output, count_by(windowed, window_keys, "views").schema, window_keys
    )
    return merge_stream_into_table(
        windowed, run, table, lambda df: count_by(df, window_keys, "views")
    )


def sliding_clicks(
    spark: SparkSession,
    run: StreamRun,
    window_ms: int = HOUR_MS,
    slide_ms: int = _SLIDE_MS,
) -> DataFrame:
    """Maintain a table of clicks per user and sliding window, summed from per-pane counts."""
    keys = ["user_id", WINDOW_START_COL, END]
    update_scope = UpdateScope(["user_id"], back_ms=window_ms)

    def build_report(panes: DataFrame) -> DataFrame:
        clicks = panes.withColumnRenamed("views", "clicks")
        return sum_by(sliding(clicks, window_ms, slide_ms), keys)

    stream = timed_click_stream(spark, run)
    pane_size_ms = pane_ms(window_ms, slide_ms)
    return _maintain_count_report(
        stream, run, ["user_id"], pane_size_ms, build_report, keys, update_scope
    )


def sliding_top_urls(
    spark: SparkSession,
    run: StreamRun,
    window_ms: int = HOUR_MS,
    slide_ms: int = _SLIDE_MS,
    places: int = 10,
) -> DataFrame:
    """Maintain a table of the most viewed URLs per sliding window."""
    build_report = partial(
        traffic.top_urls, window_ms=window_ms, slide_ms=slide_ms, places=places
    )
    stream = _read_clicks_with_url(spark, run)
    pane_size_ms = pane_ms(window_ms, slide_ms)
    keys = [WINDOW_START_COL, "place"]
    update_scope = UpdateScope(back_ms=window_ms)
    return _maintain_count_report(
        stream, run, ["url"], pane_size_ms, build_report, keys, update_scope
    )


def traffic_spikes(
    spark: SparkSession,
    run: StreamRun,
    lookback_minutes: int = 10,
    least_views: int = 5,
) -> DataFrame:
    """Maintain a table of minutes in which a URL's views exceed its lookback-period total."""
    build_report = partial(
        traffic.spikes,
        window_ms=MINUTE_MS,
        lookback=lookback_minutes,
        least_views=least_views,
    )
    keys = ["url", WINDOW_START_COL]
    update_scope = UpdateScope(["url"], ahead_ms=lookback_minutes * MINUTE_MS)
    return _maintain_count_report(
        _read_clicks_with_url(spark, run),
        run,
        ["url"],
        MINUTE_MS,
        build_report,
        keys,
        update_scope,
    )


def event_traffic(
    spark: SparkSession, run: StreamRun, window_ms: int = HOUR_MS
) -> DataFrame:
    """Maintain a table of views and exact distinct visitors per event type and window."""
    events = file_stream(spark, run, EVENTS.schema).withColumn(
        "ts_ms", utc_clock_ms(col("ts"))
    )
    group_cols = ["event_type", "user_id"]
    keys = ["event_type", WINDOW_START_COL, END]
    build_report = partial(traffic.views_and_visitors, keys=keys)
    return _maintain_count_report(
        events, run, group_cols, window_ms, build_report, keys, UpdateScope(keys)
    )


def sliding_visitors(
    spark: SparkSession,
    run: StreamRun,
    window_ms: int = HOUR_MS,
    slide_ms: int = _SLIDE_MS,
) -> DataFrame:
    """Maintain approximate distinct visitors per sliding window, using one HLL sketch per pane."""

    def aggregate_batch(batch: Batch) -> DataFrame:
        return batch.rows.groupBy(WINDOW_START_COL).agg(
            traffic.visitor_sketch().alias("sketch")
        )

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy(WINDOW_START_COL).agg(
            hll_union_agg("sketch").alias("sketch")
        )

    panes = MergeTable(
        spark,
        run.state_path("panes"),
        f"{WINDOW_START_COL} bigint, sketch binary",
        merge_sketches,
    )
    clicks_with_user = timed_click_stream(spark, run).filter(isnotnull("user_id"))
    stream = assign_tumbling_windows(
        clicks_with_user, pane_ms(window_ms, slide_ms)
    ).select("user_id", WINDOW_START_COL)
    build_report = partial(
        traffic.estimated_sliding_visitors, window_ms=window_ms, slide_ms=slide_ms
    )
    return maintain_report(
        stream,
        run,
        panes,
        aggregate_batch,
        build_report,
        [WINDOW_START_COL],
        UpdateScope(back_ms=window_ms),
    )


def sessionize(
    spark: SparkSession, run: StreamRun, gap_ms: int = MINUTE_MS
) -> DataFrame:
    """Maintain a table of user sessions; a late click can extend a session or merge two."""
    schema = (
        "user_id string, session_start_ms bigint, session_end_ms bigint, clicks bigint"
    )

    def merge_user_sessions(partial_sessions: DataFrame) -> DataFrame:
        return merge_sessions(
            partial_sessions, ["user_id"], F.sum("clicks").alias("clicks")
        )

    table = MergeTable(spark, run.output, schema, merge_user_sessions)

    def process_batch(batch: Batch) -> None:
        partial_sessions = build_partial_sessions(
            batch.rows, ["user_id"], gap_ms, count("*").alias("clicks")
        )
        table.apply(merge_user_sessions(batch.cache(partial_sessions)), batch.id)

    for_each_batch(
        click_stream(spark, run).select("user_id", "ts_ms"), run, process_batch
    )
    return finalize_table(table, run)


def build_dashboard(
    spark: SparkSession,
    source: str,
    output: str,
    resolutions_ms: Sequence[int] = _DASHBOARD_RESOLUTIONS_MS,
) -> DataFrame:
    """Write views and exact distinct visitors per page to one table, partitioned by resolution."""

    def read_clicks(session: SparkSession) -> DataFrame:
        return session.read.schema(CLICK_SCHEMA).parquet(
            source, recursiveFileLookup=True
        )

    aggregation_session = create_aggregation_session(
        spark, read_clicks(spark).count(), len(resolutions_ms)
    )
    rollup = traffic.page_rollup(read_clicks(aggregation_session), resolutions_ms)
    rollup.write.partitionBy("window_ms").parquet(output)
    return spark.read.schema(rollup.schema).parquet(output).select(*rollup.columns)
