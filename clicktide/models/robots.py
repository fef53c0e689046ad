"""Detect bots by scoring each user's click timing and navigation pattern.

Timing looks automated when clicks arrive faster than people can read, or at regular intervals.
Navigation looks automated when it crawls successive URLs of the same page type. A bot must show
both signals: a shared account is fast but visits varied page types, while a person paging
through a guide stays on one page type but clicks slowly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clicktide import storage
from clicktide.analytics.journeys import SESSION_GAP_MS, user_timelines
from clicktide.operators.skew import lookup_join
from clicktide.operators.timeline import latest

_MIN_DWELL_MS = 1_500
_REGULAR_INTERVAL_TOLERANCE = 0.1

# Transition count at which the score gets half weight, so that short visits score low.
_HALF_CONFIDENCE_TRANSITIONS = 20


def _transition_share(is_transition: Column, condition: Column) -> Column:
    return zeroifnull(
        try_divide(count_if(is_transition & condition), count_if(is_transition))
    )


def robot_scores(
    clicks: DataFrame, threshold: float = 0.65, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return one row per user with the features, a ``robot_score`` from 0 to 1 and ``is_robot``."""
    interval_ms = col("ts_ms") - col("before.ts_ms")
    lagged_clicks = user_timelines(clicks, "url", "page").scan_chain(
        {"before": latest(struct("ts_ms", "url", "page")).before()},
        {"pause_before": latest(when(interval_ms > 0, interval_ms)).before()},
    )
    url_changed = col("url") != col("before.url")
    # The same URL at the same timestamp is a duplicate event, not a transition.
    is_transition = (interval_ms <= gap_ms) & (url_changed | (interval_ms > 0))
    is_regular = (
        F.abs(interval_ms - col("pause_before"))
        <= _REGULAR_INTERVAL_TOLERANCE * interval_ms
    )
    features = lagged_clicks.groupBy("user_id").agg(
        count("*").alias("clicks"),
        count_if(is_transition).alias("moves"),
        _transition_share(is_transition, interval_ms < _MIN_DWELL_MS).alias(
            "fast_share"
        ),
        _transition_share(is_transition, is_regular).alias("steady_share"),
        _transition_share(
            is_transition, url_changed & (col("page") == col("before.page"))
        ).alias("crawl_share"),
    )
    raw_score = sqrt(greatest("fast_share", "steady_share") * col("crawl_share"))
    score = raw_score * col("moves") / (col("moves") + _HALF_CONFIDENCE_TRANSITIONS)
    return features.withColumns({"robot_score": score, "is_robot": score >= threshold})


def exclude_robots(clicks: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop clicks from users flagged as bots in ``scores``."""
    robots = storage.materialize(scores.filter("is_robot").select("user_id"), "robots")
    return lookup_join(clicks, robots, ["user_id"], "left_anti").select(*clicks.columns)
