"""Out-of-order click metrics for tuning window sizes and watermark delays."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
)

from clicktide.functions.times import utc_date
from clicktide.operators.event_time import WATERMARK, is_late, with_watermark

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _get_watermarked_clicks(clicks: DataFrame) -> DataFrame:
    return with_watermark(clicks.select("seq", "ts_ms")).filter(isnotnull("ts_ms"))


def count_late_clicks_by_setting(
    clicks: DataFrame, window_sizes_ms: Sequence[int], delays_ms: Sequence[int]
) -> DataFrame:
    """Count the clicks dropped as late for each window size and watermark delay, in one pass."""
    late_counts = [
        struct(
            lit(window_ms).cast("bigint").alias("window_ms"),
            lit(delay_ms).cast("bigint").alias("delay_ms"),
            count_if(is_late(window_ms, delay_ms)).alias("late_clicks"),
        )
        for window_ms, delay_ms in product(window_sizes_ms, delays_ms)
    ]
    totals = _get_watermarked_clicks(clicks).agg(
        array(*late_counts).alias("each"), count("*").alias("clicks")
    )
    return totals.select(inline("each"), "clicks").select(
        "window_ms",
        "delay_ms",
        "late_clicks",
        try_divide("late_clicks", "clicks").alias("late_share"),
    )


def daily_lag_quantiles(clicks: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate lag quantiles for out-of-order clicks, grouped by watermark date."""
    lag = col(WATERMARK) - col("ts_ms")
    quantiles = percentile_approx(
        lag, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    daily_lags = (
        _get_watermarked_clicks(clicks)
        .filter(lag > 0)
        .groupBy(utc_date(col(WATERMARK)).alias("watermark_date"))
        .agg(count("*").alias("lagging_clicks"), quantiles.alias("lags"))
    )
    lag_by_pct = explode(map_from_arrays(lit(list(percentiles)), "lags")).alias(
        "pct", "lag_ms"
    )
    return daily_lags.select("*", lag_by_pct).select(
        "watermark_date", "pct", "lagging_clicks", "lag_ms"
    )
