"""Session, funnel and retention analytics.

Each user's clicks are ordered by ``ts_ms``, then ``seq``. An inactivity gap longer than
``gap_ms`` starts a new session. Clicks with a null user, URL or timestamp are excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from clicktide import storage
from clicktide.functions import urls
from clicktide.functions.times import MINUTE_MS, ceil_to, utc_date
from clicktide.operators.aggregates import count_by
from clicktide.operators.skew import salted_join
from clicktide.operators.time_joins import as_of_join
from clicktide.operators.timeline import Timeline, find_split_points, highest, latest
from clicktide.operators.windows import (
    SESSION_END_COL,
    SESSION_START_COL,
    merge_sessions,
    build_partial_sessions,
    sessionize,
)

SESSION_GAP_MS = MINUTE_MS


def filter_complete_clicks(clicks: DataFrame) -> DataFrame:
    """Drop clicks with a null user, URL or timestamp, and add a ``page`` column."""
    complete_clicks = clicks.filter(
        "user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL"
    )
    return complete_clicks.withColumn("page", urls.page(col("url")))


def user_timelines(clicks: DataFrame, *columns: str) -> Timeline:
    """Build per-user timelines of complete clicks with ``ts_ms``, ``seq`` and ``columns``."""
    keys, order_by = ["user_id"], ["ts_ms", "seq"]
    complete_clicks = filter_complete_clicks(clicks).select(*keys, *order_by, *columns)
    # Unfiltered clicks can be counted from file footers and sampled without reading URLs.
    row_count = clicks.count()
    return Timeline.of(
        complete_clicks,
        keys,
        order_by,
        find_split_points(clicks, keys, order_by, row_count),
        row_count,
    )


def sessions(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return each session's time bounds, click count, landing page and ``reached_pay`` flag."""
    partial_sessions = build_partial_sessions(
        filter_complete_clicks(clicks),
        ["user_id"],
        gap_ms,
        count("*").alias("clicks"),
        min_by("page", struct("ts_ms", "seq")).alias("page"),
        bool_or(col("page") == urls.PAY).alias("paid"),
    )
    merged = merge_sessions(
        storage.materialize(partial_sessions, "sessions"),
        ["user_id"],
        F.sum("clicks").alias("clicks"),
        min_by("page", SESSION_START_COL).alias("landing_page"),
        bool_or("paid").alias("reached_pay"),
    )
    return merged.withColumn("last_ts_ms", col(SESSION_END_COL) - gap_ms)


def landing_pages(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Compute session count, bounces, mean clicks and mean duration per landing page."""
    return (
        sessions(clicks, gap_ms)
        .groupBy("landing_page")
        .agg(
            count("*").alias("sessions"),
            count_if(col("clicks") == 1).alias("bounces"),
            avg("clicks").alias("mean_clicks"),
            avg(col("last_ts_ms") - col(SESSION_START_COL)).alias("mean_duration_ms"),
        )
    )


def count_transitions(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count URL-to-URL transitions within sessions. A null ``to_url`` marks a session exit."""
    next_click = latest(struct("url", "ts_ms")).before()
    click_pairs = (
        user_timelines(clicks, "url").reversed().scan(following=next_click).rows
    )
    dwell_ms = col("following.ts_ms") - col("ts_ms")
    return click_pairs.groupBy(
        col("url").alias("from_url"),
        when(dwell_ms <= gap_ms, col("following.url")).alias("to_url"),
    ).agg(
        count("*").alias("moves"),
        avg(when(dwell_ms <= gap_ms, dwell_ms)).alias("mean_dwell_ms"),
    )


def transitions(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Compute the count, share and mean dwell time of each URL-to-URL transition."""
    return with_transition_shares(
        storage.materialize(count_transitions(clicks, gap_ms), "moves")
    )


def with_transition_shares(transition_counts: DataFrame) -> DataFrame:
    """Add each transition's share of its source URL's total. Expects materialized counts."""
    totals = transition_counts.groupBy("from_url").agg(
        F.sum("moves").alias("all_moves")
    )
    share = (col("moves") / col("all_moves")).alias("move_share")
    return salted_join(transition_counts, totals, ["from_url"], "left").select(
        "from_url", "to_url", "moves", share, "mean_dwell_ms"
    )


def checkout_funnel(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count daily sessions that reach each funnel stage in order: product, basket, payment."""
    page = col("page")
    sort_key = struct("ts_ms", "seq")
    last_product_ts = highest(when(page == urls.PRODUCT, col("ts_ms")))
    sessionized = sessionize(
        user_timelines(clicks, "page"), gap_ms, product_ts_ms=last_product_ts
    )
    after_product = col("product_ts_ms") >= col(SESSION_START_COL)
    funnel_stages = sessionized.groupBy("user_id", SESSION_START_COL).agg(
        bool_or(after_product).alias("saw_product"),
        F.min(when(after_product & (page == urls.BASKET), sort_key)).alias(
            "first_basket"
        ),
        F.max(when(page == urls.PAY, sort_key)).alias("last_pay"),
    )
    return funnel_stages.groupBy(
        utc_date(col(SESSION_START_COL)).alias("session_date")
    ).agg(
        count("*").alias("sessions"),
        count_if("saw_product").alias("saw_product"),
        count("first_basket").alias("saw_basket"),
        count_if(col("last_pay") > col("first_basket")).alias("saw_pay"),
    )


def search_conversions(clicks: DataFrame, attribution_window_ms: int) -> DataFrame:
    """Count searches and attributed payments per search URL.

    Uses last-touch attribution: a payment is credited to the user's most recent search, if that
    search was at most ``attribution_window_ms`` earlier.
    """
    complete_clicks = filter_complete_clicks(clicks)
    searches = complete_clicks.filter(col("page") == urls.SEARCH).selectExpr(
        "user_id", "ts_ms", "seq", "url AS search_url", "ts_ms AS search_ts_ms"
    )
    payments = complete_clicks.filter(col("page") == urls.PAY).selectExpr(
        "user_id", "ts_ms", "seq AS pay_seq"
    )
    attributed_payments = (
        as_of_join(payments, searches, ["user_id"], "ts_ms", tie_break="seq")
        .selectExpr("search_url", "ts_ms - search_ts_ms AS lag_ms")
        .filter(col("lag_ms") <= attribution_window_ms)
    )
    return (
        attributed_payments.unionByName(
            searches.select("search_url"), allowMissingColumns=True
        )
        .groupBy("search_url")
        .agg(
            count_if(isnull("lag_ms")).alias("searches"),
            count("lag_ms").alias("payments"),
            avg("lag_ms").alias("mean_ms_to_pay"),
        )
    )


def open_sessions(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count open sessions at each minute boundary.

    A user has an open session if and only if they clicked less than ``gap_ms`` ago, so no
    sessionization is needed.
    """
    first_ms = ceil_to(col("ts_ms"), MINUTE_MS)
    last_ms = col("ts_ms") + gap_ms - 1
    minutes = when(first_ms <= last_ms, sequence(first_ms, last_ms, lit(MINUTE_MS)))
    user_minutes = filter_complete_clicks(clicks).select(
        "user_id", explode(minutes).alias("minute_ms")
    )
    return count_by(user_minutes.distinct(), ["minute_ms"], "open_sessions")


def retention(clicks: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of users first seen on the same UTC date.

    Both window functions see one row per day, so the date range bounds their partition size.
    """
    daily_activity = (
        clicks.dropna(subset=["user_id", "ts_ms"])
        .select("user_id", utc_date(col("ts_ms")).alias("day"))
        .distinct()
        .withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
        .withColumn("days_since", datediff("day", "cohort_date"))
    )
    return (
        count_by(daily_activity, ["cohort_date", "days_since"], "active_users")
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_date")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )
