"""Forecast each page's hourly views from its average traffic and daily seasonality.

Low-traffic pages have too few clicks to estimate their own seasonality, so each page's hourly
profile is shrunk toward the site-wide profile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from clicktide import storage
from clicktide.functions.times import DAY_MS, HOUR_MS, div, floor_to
from clicktide.functions.urls import page
from clicktide.operators.aggregates import count_by

_HOURS_PER_DAY = 24

# Click count at which page-level and site-wide seasonality have equal weight.
_SEASONALITY_PRIOR = 2_000


def _hour_of_day() -> Column:
    return div(pmod("hour_start_ms", lit(DAY_MS)), HOUR_MS).cast("int")


def hourly_views(clicks: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    event_time = col("ts_ms")
    clicks_in_range = clicks.filter(
        isnotnull("url") & (event_time >= start_ms) & (event_time < end_ms)
    )
    keys = [
        page(col("url")).alias("page"),
        floor_to(event_time, HOUR_MS).alias("hour_start_ms"),
    ]
    return count_by(clicks_in_range, keys, "views")


def forecast(
    history: DataFrame, history_days: int, start_ms: int, horizon_hours: int
) -> DataFrame:
    """Return ``forecast_views`` per page and hour, given whole days of hourly view history."""
    views_by_hour = [
        zeroifnull(F.sum(when(_hour_of_day() == hour, col("views"))))
        for hour in range(_HOURS_PER_DAY)
    ]
    site_views = history.agg(*views_by_hour).collect()[0]
    site_seasonality = lit([views / max(sum(site_views), 1) for views in site_views])

    forecast_hours = sequence(
        lit(start_ms), lit(start_ms + (horizon_hours - 1) * HOUR_MS), lit(HOUR_MS)
    )
    page_hours = (
        history.groupBy("page")
        .agg(F.sum("views").alias("views"), array(*views_by_hour).alias("views_at"))
        .withColumn("hour_start_ms", explode(forecast_hours.cast("array<bigint>")))
    )
    hourly_share = (
        get("views_at", _hour_of_day())
        + _SEASONALITY_PRIOR * site_seasonality[_hour_of_day()]
    ) / (col("views") + _SEASONALITY_PRIOR)
    expected_views = col("views") / history_days * hourly_share
    return page_hours.select(
        "page", "hour_start_ms", expected_views.alias("forecast_views")
    )


def backtest(
    clicks: DataFrame, cutoff_ms: int, history_days: int = 5, horizon_hours: int = 48
) -> DataFrame:
    """Forecast hourly views starting at the cutoff and join them with the actual views."""
    if cutoff_ms % HOUR_MS:
        raise ValueError("the cutoff must be a full hour")
    time_range = (
        cutoff_ms - history_days * DAY_MS,
        cutoff_ms + horizon_hours * HOUR_MS,
    )
    views = storage.materialize(hourly_views(clicks, *time_range), "hours")
    history = views.filter(col("hour_start_ms") < cutoff_ms)
    return (
        forecast(history, history_days, cutoff_ms, horizon_hours)
        .join(views, ["page", "hour_start_ms"], "left")
        .select(
            "page",
            "hour_start_ms",
            zeroifnull("views").alias("actual_views"),
            "forecast_views",
        )
    )
