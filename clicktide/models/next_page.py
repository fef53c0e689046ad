"""Predict a user's next page with a second-order Markov model.

The model predicts the page's most frequent successor, unless another is significantly more
frequent given the previous page. For an unseen page, it falls back to the current page.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, sqrt, struct, when

from clicktide import storage
from clicktide.analytics.journeys import SESSION_GAP_MS, user_timelines
from clicktide.operators.aggregates import sum_by, count_by
from clicktide.operators.skew import lookup_join
from clicktide.operators.timeline import latest

# Margin, in standard errors, for a second-order prediction to override the first-order one.
_MIN_LEAD_MARGIN = 2.0


@dataclass(frozen=True)
class NextPageModel:
    """Lookup tables of first-order predictions and second-order overrides.

    ``usual`` is keyed by page, and ``special`` overrides it by previous page and page.
    """

    usual: DataFrame
    special: DataFrame

    def predict(self, transitions: DataFrame) -> DataFrame:
        """Add ``predicted_page`` to rows that have a ``page`` and a ``previous_page``."""
        joined_df = lookup_join(
            lookup_join(transitions, self.usual, ["page"]),
            self.special,
            ["previous_page", "page"],
        )
        prediction = coalesce("special", "usual", "page")
        return joined_df.withColumn("predicted_page", prediction).drop(
            "special", "usual"
        )


def page_steps(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per in-session transition, with the previous, current and next page."""
    in_session = col("ts_ms") - col("before.ts_ms") <= gap_ms
    previous_page = when(in_session, col("before.page")).alias("previous_page")
    lagged_clicks = user_timelines(clicks, "page").scan_chain(
        {"before": latest(struct("page", "ts_ms")).before()},
        {"origin": latest(struct("seq", "ts_ms", "page", previous_page)).before()},
    )
    return lagged_clicks.filter(in_session).select(
        "origin.*", col("page").alias("next_page"), col("ts_ms").alias("next_ts_ms")
    )


def fit(transitions: DataFrame) -> NextPageModel:
    counts = storage.materialize(
        count_by(transitions, ["previous_page", "page", "next_page"], "moves")
    )
    top_successor = min_by("next_page", struct(-col("moves"), "next_page"))
    first_order_counts = sum_by(counts.drop("previous_page"), ["page", "next_page"])
    defaults = storage.materialize(
        first_order_counts.groupBy("page").agg(top_successor.alias("usual"))
    )

    default_transitions = when(
        col("next_page") == col("usual"), col("moves")
    ).otherwise(0)
    context_stats = (
        lookup_join(counts.dropna(), defaults, ["page"])
        .groupBy("previous_page", "page")
        .agg(
            top_successor.alias("special"),
            F.max("moves").alias("pro"),
            F.sum(default_transitions).alias("contra"),
        )
    )
    top_count = col("pro")
    default_count = col("contra")
    overrides = context_stats.filter(
        top_count - default_count > _MIN_LEAD_MARGIN * sqrt(top_count + default_count)
    )
    return NextPageModel(defaults, storage.materialize(overrides.drop("pro", "contra")))


def backtest(clicks: DataFrame, cutoff_ms: int) -> DataFrame:
    """Train on transitions completed before the cutoff; predict those starting at or after it."""
    transitions = storage.materialize(page_steps(clicks), "steps")
    model = fit(transitions.filter(col("next_ts_ms") < cutoff_ms))
    predictions = model.predict(transitions.filter(col("ts_ms") >= cutoff_ms))
    return predictions.select("seq", "page", "next_page", "predicted_page")
