"""Segment users by the page types they visit, using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from clicktide import storage
from clicktide.analytics.journeys import filter_complete_clicks
from clicktide.functions.urls import SHOP_PAGES
from clicktide.operators.aggregates import count_by

# Shares range from 0 to 1; centroids that move less than this have converged.
_CONVERGENCE_TOLERANCE = 2e-3


def page_profiles(clicks: DataFrame, pages: Sequence[str] = SHOP_PAGES) -> DataFrame:
    """Return each user's total ``clicks`` on the given pages and the per-page ``shares``."""
    shares = [count_if(col("page") == page) / count("*") for page in pages]
    return (
        filter_complete_clicks(clicks)
        .filter(col("page").isin(list(pages)))
        .groupBy("user_id")
        .agg(count("*").alias("clicks"), array(*shares).alias("shares"))
    )


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(col("shares")))


def fit(profiles: DataFrame, num_segments: int, num_runs: int) -> KMeansModel:
    """Return the lowest-cost model from several runs, preferring those with no empty cluster.

    Most users have few clicks and share their profile with many others, so only distinct
    profiles are clustered, weighted by user count.
    """
    train_df = _with_feature_vector(
        storage.materialize(count_by(profiles, ["shares"], "users"), "profiles")
    )
    kmeans = KMeans(
        k=num_segments,
        initMode="random",
        tol=_CONVERGENCE_TOLERANCE,
        weightCol="users",
        predictionCol="segment",
    )
    models = [kmeans.setSeed(seed).fit(train_df) for seed in range(num_runs)]
    models.sort(key=lambda model: model.summary.trainingCost)
    return next(
        (model for model in models if all(model.summary.clusterSizes)), models[0]
    )


def segment_users(
    clicks: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each user's click count and 0-based ``segment``."""
    profiles = storage.materialize(page_profiles(clicks), "profiles")
    profiles_differ = profiles.agg(F.min("shares") != F.max("shares")).collect()[0][0]
    if not profiles_differ:
        return profiles.select("user_id", "clicks", lit(0).alias("segment"))
    predictions = fit(profiles, num_segments, num_runs).transform(
        _with_feature_vector(profiles)
    )
    return predictions.select("user_id", "clicks", "segment")
