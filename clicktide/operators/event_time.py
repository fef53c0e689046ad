"""Exact per-row watermarks and late-event detection based on arrival order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    stack,
)

from clicktide import storage
from clicktide.functions.times import floor_to, window_end
from clicktide.operators.skew import can_broadcast_row_count
from clicktide.operators.timeline import Timeline, find_split_points, highest, lowest
from clicktide.operators.windows import END
from clicktide.session import CHUNK_ROWS_KEY, get_setting

WATERMARK = "watermark_ms"


def with_watermark(
    clicks: DataFrame,
    initial_watermark_ms: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``watermark_ms``, the maximum ``ts_ms`` over all rows with a smaller ``seq``.

    Spark's ``withWatermark`` advances once per micro-batch, so which rows it drops depends on
    timing. This watermark advances per row and is deterministic. ``initial_watermark_ms`` is the
    maximum event time in earlier input, and ``row_count`` is the number of rows, if known.
    """
    splits = find_split_points(clicks, [], ["seq"], row_count)
    scanned = Timeline.of(clicks, [], ["seq"], splits).scan(
        **{WATERMARK: highest("ts_ms").before()}
    )
    return scanned.rows.withColumn(
        WATERMARK, greatest(WATERMARK, lit(initial_watermark_ms))
    )


def is_late(window_ms: Column | int, delay_ms: int = 0) -> Column:
    """Return whether a row arrived after its window closed, rather than merely out of order."""
    close_time_ms = window_end(col("ts_ms"), window_ms) + delay_ms
    return coalesce(close_time_ms <= col(WATERMARK), lit(False))


def _window_boundaries(
    windowed_df: DataFrame, window_ms: int, delay_ms: int
) -> DataFrame:
    """Return each window end in use, with the first ``seq`` that closes it but no later window."""
    last_closed_end = floor_to(col("ts_ms") - delay_ms, window_ms).alias("closes")
    stacked_ends = stack(lit(2), END, lit(None), "closes", "seq").alias(END, "seq")
    return (
        windowed_df.filter(isnotnull("ts_ms"))
        .groupBy(END, last_closed_end)
        .agg(F.min("seq").alias("seq"))
        .select(stacked_ends)
        .groupBy(END)
        .agg(F.min("seq").alias("closing_seq"))
    )


def with_lateness(
    clicks: DataFrame,
    window_ms: int,
    delay_ms: int = 0,
    initial_watermark_ms: int | None = None,
    row_count: int | None = None,
    materialize: Callable[[DataFrame], DataFrame] = storage.materialize,
) -> DataFrame:
    """Add ``window_end_ms`` and a ``late`` flag matching ``is_late``, avoiding a sort if possible.

    A window is closed by the first row whose event time is at least ``delay_ms`` past its end,
    and its rows with a greater ``seq`` are late. The closing ``seq`` is computed on a per-window
    summary, stored by ``materialize``, and then broadcast. Falls back to per-row watermarks
    when there are too many windows to broadcast, or nearly as many windows as rows.
    """
    spark = clicks.sparkSession
    row_count = clicks.count() if row_count is None else row_count
    windowed_df = clicks.withColumn(END, window_end(col("ts_ms"), window_ms))
    boundaries = materialize(_window_boundaries(windowed_df, window_ms, delay_ms))
    num_windows = boundaries.count()

    if 2 * num_windows > row_count or not can_broadcast_row_count(
        spark, num_windows, fields=2
    ):
        enriched_df = with_watermark(windowed_df, initial_watermark_ms, row_count)
        late = is_late(window_ms, delay_ms)
    else:
        fits_one_chunk = num_windows <= get_setting(spark, CHUNK_ROWS_KEY)
        splits = (
            []
            if fits_one_chunk
            else find_split_points(boundaries, [], [END], num_windows)
        )
        reversed_timeline = Timeline.of(boundaries, [], [END], splits).reversed()
        closing_seqs = reversed_timeline.scan(closing_seq=lowest("closing_seq")).rows
        enriched_df = windowed_df.join(broadcast(closing_seqs), END, "left")
        already_closed = col(END) + delay_ms <= lit(initial_watermark_ms)
        late = coalesce(already_closed | (col("seq") > col("closing_seq")), lit(False))
    return enriched_df.select(*windowed_df.columns, late.alias("late"))


def advances_watermark() -> Column:
    """Return whether a row's event time is greater than that of all preceding rows."""
    return coalesce(col("ts_ms") > col(WATERMARK), isnotnull("ts_ms"))
