"""Predict at a session's first click whether it will reach the payment page.

The estimate is the landing page's conversion rate times a user lift: the user's rate in earlier
sessions relative to the overall rate. Both rates are shrunk toward the overall rate, with the
strength of the user prior chosen to minimise squared error on the training sessions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, least, lit, zeroifnull

from clicktide import storage
from clicktide.analytics.journeys import SESSION_GAP_MS, sessions
from clicktide.operators.skew import lookup_join
from clicktide.operators.timeline import Timeline, total
from clicktide.operators.windows import SESSION_START_COL

# Priors are pseudo-counts of sessions that convert at the overall rate.
_PAGE_PRIOR = 20
_USER_PRIORS = (2, 5, 10, 20, 50, 200, 1_000_000)


def _pay_probability(overall_rate: float, user_prior: int) -> Column:
    user_rate = (col("earlier_paid") + user_prior * overall_rate) / (
        col("earlier_sessions") + user_prior
    )
    lift = user_rate / overall_rate if overall_rate else lit(1.0)
    return least(coalesce("page_rate", lit(overall_rate)) * lift, lit(1.0))


@dataclass(frozen=True)
class CheckoutModel:
    overall_rate: float
    page_rates: DataFrame
    user_prior: int

    def predict(self, sessions_df: DataFrame) -> DataFrame:
        """Add ``pay_probability`` to sessions returned by ``with_history``."""
        joined_df = lookup_join(sessions_df, self.page_rates, ["landing_page"])
        probability = _pay_probability(self.overall_rate, self.user_prior)
        return joined_df.withColumn("pay_probability", probability).drop("page_rate")


def with_history(sessions_df: DataFrame) -> DataFrame:
    """Add the user's counts of earlier sessions and earlier conversions to each session."""
    timeline = Timeline.of(sessions_df, ["user_id"], [SESSION_START_COL]).scan(
        earlier_sessions=total(lit(1)).before(),
        earlier_paid=total(col("reached_pay").cast("int")).before(),
    )
    return timeline.rows.fillna(0, ["earlier_sessions", "earlier_paid"])


def fit(train_df: DataFrame) -> CheckoutModel:
    label = col("reached_pay").cast("double")
    overall_rate = train_df.agg(avg(label)).collect()[0][0] or 0.0
    page_rate = (F.sum(label) + _PAGE_PRIOR * overall_rate) / (count("*") + _PAGE_PRIOR)
    page_rates = storage.materialize(
        train_df.groupBy("landing_page").agg(page_rate.alias("page_rate"))
    )

    squared_errors = [
        zeroifnull(F.sum((label - _pay_probability(overall_rate, prior)) ** 2))
        for prior in _USER_PRIORS
    ]
    errors = (
        lookup_join(train_df, page_rates, ["landing_page"])
        .agg(*squared_errors)
        .collect()[0]
    )
    _, user_prior = min(zip(errors, _USER_PRIORS))
    return CheckoutModel(overall_rate, page_rates, user_prior)


def backtest(
    clicks: DataFrame, cutoff_ms: int, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Train on sessions known to be closed by the cutoff; score those starting at or after it."""
    with storage.Stages("sessions") as stages:
        sessions_df = storage.materialize(
            with_history(stages.store(sessions(clicks, gap_ms)))
        )
    model = fit(sessions_df.filter(col("last_ts_ms") < cutoff_ms - gap_ms))
    predictions = model.predict(sessions_df.filter(col(SESSION_START_COL) >= cutoff_ms))
    return predictions.select(
        "user_id", SESSION_START_COL, "reached_pay", "pay_probability"
    )
