"""Event-time windows: tumbling, sliding and session.

Windows are ``[start, end)`` in epoch milliseconds and aligned to the epoch.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, sequence, when

from clicktide.functions.times import ceil_to, floor_to
from clicktide.operators.timeline import Fold, Timeline, highest

WINDOW_START_COL = "window_start_ms"
END = "window_end_ms"
SESSION_START_COL = "session_start_ms"
SESSION_END_COL = "session_end_ms"


def assign_tumbling_windows(
    df: DataFrame, window_ms: int, time_col: str = "ts_ms"
) -> DataFrame:
    """Add each row's window bounds, dropping rows with a null timestamp."""
    start = floor_to(col(time_col), window_ms)
    return df.filter(isnotnull(time_col)).withColumns(
        {WINDOW_START_COL: start, END: start + window_ms}
    )


def pane_ms(window_ms: int, slide_ms: int) -> int:
    """Return the largest pane size that aligns with every sliding window boundary."""
    return math.gcd(window_ms, slide_ms)


def sliding(panes_df: DataFrame, window_ms: int, slide_ms: int) -> DataFrame:
    """Explode each pane into the sliding windows that contain it.

    Aggregate by pane first, then by window, to replicate partial aggregates instead of clicks.
    """
    min_start = ceil_to(col(WINDOW_START_COL) - window_ms + 1, slide_ms)
    max_start = col(WINDOW_START_COL)
    window_starts = when(
        min_start <= max_start, sequence(min_start, max_start, lit(slide_ms))
    )
    return panes_df.withColumn(WINDOW_START_COL, explode(window_starts)).withColumn(
        END, col(WINDOW_START_COL) + window_ms
    )


def sessionize(clicks: Timeline, gap_ms: int, **folds: Fold) -> DataFrame:
    """Add each click's session start to a timeline ordered by ``ts_ms``.

    A gap of exactly ``gap_ms`` still continues the session. Additional folds are computed in
    the same pass and run over the whole key, not just the session.
    """
    ts = col("ts_ms")
    is_new_session = coalesce(ts - col("previous_ts_ms") > gap_ms, lit(True))
    return clicks.scan_chain(
        {"previous_ts_ms": highest(ts).before(), **folds},
        {SESSION_START_COL: highest(when(is_new_session, ts))},
    )


def build_partial_sessions(
    clicks_df: DataFrame, keys: Sequence[str], gap_ms: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate clicks into partial sessions, each ending ``gap_ms`` after its last click.

    Clicks in the same gap-sized time bucket always share a session, so they can be
    aggregated without sorting, mostly before the shuffle.
    """
    ts = col("ts_ms")
    return (
        clicks_df.filter(ts.isNotNull())
        .groupBy(*keys, floor_to(ts, gap_ms + 1).alias("_stretch"))
        .agg(
            F.min(ts).alias(SESSION_START_COL),
            (F.max(ts) + gap_ms).alias(SESSION_END_COL),
            *agg_exprs
        )
        .drop("_stretch")
    )


def merge_sessions(
    partial_sessions_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Merge and aggregate each key's overlapping or adjacent partial sessions.

    The input should be stored or cached.
    """
    start = col(SESSION_START_COL)
    is_new_session = coalesce(start > col("_reached"), lit(True))
    return (
        Timeline.of(partial_sessions_df, keys, [SESSION_START_COL])
        .scan_chain(
            {"_reached": highest(SESSION_END_COL).before()},
            {"_opened": highest(when(is_new_session, start))},
        )
        .groupBy(*keys, col("_opened").alias(SESSION_START_COL))
        .agg(F.max(SESSION_END_COL).alias(SESSION_END_COL), *agg_exprs)
    )
