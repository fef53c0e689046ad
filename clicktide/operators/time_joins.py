"""Interval and as-of joins on key and time. Rows with a null key or timestamp never match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from clicktide.functions.times import floor_to
from clicktide.operators.timeline import Timeline, latest

TIME_BUCKET_COL = "slot_ms"


def _overlapping_buckets(start_ms: Column, interval_ms: int, bucket_ms: int) -> Column:
    first = floor_to(start_ms, bucket_ms)
    last = floor_to(start_ms + interval_ms, bucket_ms)
    return sequence(first, last, lit(bucket_ms))


def add_interval_join_buckets(
    left: DataFrame, right: DataFrame, within_ms: int, intervals_per_bucket: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Add a ``slot_ms`` time bucket as a join key, so that only rows close in time are compared.

    A right row is assigned to the bucket of its ``right_ts_ms``. A left row is exploded into the
    one or two buckets that overlap the ``within_ms`` interval after its ``left_ts_ms``. Wider
    buckets replicate fewer rows but require more comparisons.
    """
    bucket_ms = intervals_per_bucket * (within_ms + 1)
    return (
        left.withColumn(
            TIME_BUCKET_COL,
            explode(_overlapping_buckets(col("left_ts_ms"), within_ms, bucket_ms)),
        ),
        right.withColumn(TIME_BUCKET_COL, floor_to(col("right_ts_ms"), bucket_ms)),
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the nearest right row with the same key at or before its timestamp.

    With ``forward``, match the nearest row at or after it instead. Ties on time are resolved by
    the largest ``tie_break`` for backward joins and the smallest for forward joins. The inputs
    must share only the key and time columns. Both are sorted into a single timeline, so no
    candidate pairs are generated.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    right_order, left_order = (1, 0) if forward else (0, 1)
    combined_df = left.withColumns(
        {"_turn": lit(left_order), "_tie": xxhash64(*left.columns)}
    ).unionByName(
        right.dropna(subset=[*keys, time_col]).select(
            *keys,
            time_col,
            lit(right_order).alias("_turn"),
            col(tie_break).alias("_tie"),
            struct(*value_cols).alias("_other"),
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline.of(combined_df, keys, [time_col, "_turn", "_tie"])
    filled_df = (
        (timeline.reversed() if forward else timeline)
        .scan(_other=latest("_other"))
        .rows
    )
    match = when(isnotnull(time_col), col("_other"))
    return filled_df.filter(col("_turn") == left_order).select(
        *left.columns, *(match[name].alias(name) for name in value_cols)
    )
