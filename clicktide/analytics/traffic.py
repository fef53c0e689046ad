"""Traffic metrics over time: page views, unique visitors, and top URLs and users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from clicktide.functions.times import floor_to, time_text, utc_date
from clicktide.functions.urls import page
from clicktide.operators.aggregates import sum_by, count_by, top_k
from clicktide.operators.windows import (
    END,
    WINDOW_START_COL,
    sliding,
    assign_tumbling_windows,
)
from clicktide.sources.literals import create_indexed_dataframe

# 2^14 registers: a standard error of 0.8% in at most 16 KB, and far less for small groups.
_HLL_LG_CONFIG_K = 14


def url_summary(clicks: DataFrame) -> DataFrame:
    """Compute views and first and last timestamps per URL, for batch or streaming input."""
    return clicks.groupBy("url").agg(
        count("*").alias("views"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )


def watchlist_activity(clicks: DataFrame, urls: Sequence[str]) -> DataFrame:
    """Return views and the latest timestamp for each listed URL, including those with no views."""
    watchlist = create_indexed_dataframe(
        clicks.sparkSession, [(url,) for url in urls], "list_no int, url string"
    )
    activity = url_summary(clicks.filter(col("url").isin(list(urls))))
    return watchlist.join(activity, "url", "left").select(
        "list_no", "url", zeroifnull("views").alias("views"), "last_ts_ms"
    )


def time_columns(clicks: DataFrame, bucket_ms: int) -> DataFrame:
    """Return each click's formatted UTC time and its bucket bounds as epoch ms and UTC text."""
    start = floor_to(col("ts_ms"), bucket_ms)
    end = start + bucket_ms
    return clicks.select(
        "seq",
        time_text(col("ts_ms")).alias("time_text"),
        start.alias("bucket_start_ms"),
        end.alias("bucket_end_ms"),
        concat(time_text(start), lit(" ~ "), time_text(end)).alias("bucket_text"),
    )


def top_urls(panes: DataFrame, window_ms: int, slide_ms: int, places: int) -> DataFrame:
    """Return the top ``places`` URLs per sliding window, given ``views`` per URL and pane."""
    views = sum_by(sliding(panes, window_ms, slide_ms), ["url", WINDOW_START_COL, END])
    ranked = top_k(views, [WINDOW_START_COL], [desc("views"), asc("url")], places)
    return ranked.select(WINDOW_START_COL, END, "place", "url", "views")


def get_top_user_per_window(clicks: DataFrame, window_ms: int) -> DataFrame:
    """Return each window's most active user and click share, breaking ties by latest arrival."""
    user_counts = (
        assign_tumbling_windows(clicks, window_ms)
        .groupBy(WINDOW_START_COL, END, "user_id")
        .agg(count("*").alias("clicks"), F.max("seq").alias("last_seq"))
    )
    return user_counts.groupBy(WINDOW_START_COL, END).agg(
        max_by("user_id", struct("clicks", "last_seq")).alias("user_id"),
        F.max("clicks").alias("clicks"),
        (F.max("clicks") / F.sum("clicks")).alias("click_share"),
    )


def views_and_visitors(views_per_user: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum views and count non-null users per key. Expects one row per key and ``user_id``."""
    return views_per_user.groupBy(*keys).agg(
        F.sum("views").alias("views"), count("user_id").alias("visitors")
    )


def page_rollup(clicks: DataFrame, resolutions_ms: Sequence[int]) -> DataFrame:
    """Compute views and exact unique visitors per page at each time resolution, in one scan."""
    resolution = explode(lit(sorted(set(resolutions_ms))).cast("array<bigint>"))
    windowed_clicks = (
        clicks.dropna(subset=["url", "ts_ms"])
        .withColumn("page", page(col("url")))
        .withColumn("window_ms", resolution)
        .withColumn(WINDOW_START_COL, floor_to(col("ts_ms"), col("window_ms")))
    )
    keys = ["window_ms", "page", WINDOW_START_COL]
    return views_and_visitors(
        count_by(windowed_clicks, [*keys, "user_id"], "views"), keys
    )


def spikes(
    windows: DataFrame, window_ms: int, lookback: int, least_views: int
) -> DataFrame:
    """Find windows where a URL's ``views`` exceed its total over the prior ``lookback`` windows.

    Only windows with at least ``least_views`` views qualify, so only those are equi-joined to
    their preceding windows.
    """
    prior_starts = sequence(
        col(WINDOW_START_COL) - lookback * window_ms,
        col(WINDOW_START_COL) - window_ms,
        lit(window_ms),
    )
    candidates = windows.filter(col("views") >= least_views)
    prior_windows = windows.select(
        "url", col(WINDOW_START_COL).alias("prior_ms"), col("views").alias("prior")
    )
    return (
        candidates.withColumn("prior_ms", explode(prior_starts))
        .join(prior_windows, ["url", "prior_ms"], "left")
        .groupBy("url", WINDOW_START_COL, "views")
        .agg(zeroifnull(F.sum("prior")).alias("prior_views"))
        .filter(col("views") > col("prior_views"))
    )


def visitor_sketch() -> Column:
    """Build a HyperLogLog sketch of user IDs, hashed because the sketch skips empty strings."""
    return hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K)


def estimated_daily_visitors(clicks: DataFrame) -> DataFrame:
    """Compute exact views and approximate unique visitors per URL and UTC date."""
    return (
        clicks.dropna(subset=["user_id", "url", "ts_ms"])
        .groupBy("url", utc_date(col("ts_ms")).alias("event_date"))
        .agg(
            count("*").alias("views"),
            hll_sketch_estimate(visitor_sketch()).alias("visitors"),
        )
    )


def estimated_sliding_visitors(
    panes: DataFrame, window_ms: int, slide_ms: int
) -> DataFrame:
    """Estimate unique visitors per sliding window by merging the ``sketch`` of each pane."""
    visitors = hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors")
    return (
        sliding(panes, window_ms, slide_ms).groupBy(WINDOW_START_COL, END).agg(visitors)
    )
