"""Models trained on the start of the week and applied to its end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide.analytics.traffic import get_top_user_per_window
from clicktide.functions.times import HOUR_MS
from clicktide.models import checkout, forecast, next_page
from clicktide.models.recommendations import recommend
from clicktide.models.robots import robot_scores, exclude_robots
from clicktide.models.segments import segment_users
from clicktide.sources.tables import CLICK_LOG

# 2025-03-08 00:00 UTC: models are trained only on data before this cutoff.
CUTOFF_MS = 1_741_392_000_000


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted next page for each click after the cutoff."""
    return next_page.backtest(CLICK_LOG.read(spark, data_dir), CUTOFF_MS)


def session_checkout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkout outcome and predicted probability for each session after the cutoff."""
    return checkout.backtest(CLICK_LOG.read(spark, data_dir), CUTOFF_MS)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of four segments based on the page types they visit."""
    return segment_users(CLICK_LOG.read(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen products per user, based on views before the cutoff."""
    return recommend(CLICK_LOG.read(spark, data_dir).filter(col("ts_ms") < CUTOFF_MS))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual views per page for the 48 hours starting at the cutoff."""
    return forecast.backtest(CLICK_LOG.read(spark, data_dir), CUTOFF_MS)


def robot_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's bot score and classification, based on click rate and navigation."""
    return robot_scores(CLICK_LOG.read(spark, data_dir))


def human_hourly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's most active user and their share of clicks, after filtering out bots."""
    clicks = CLICK_LOG.read(spark, data_dir)
    return get_top_user_per_window(
        exclude_robots(clicks, robot_scores(clicks)), HOUR_MS
    )
