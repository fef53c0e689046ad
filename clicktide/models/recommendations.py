"""Recommend unseen products based on what similar users view.

Users are clustered by label propagation on the user-product view graph. Each user's label
(``taste``) starts as their top-weighted product; products and users then alternately adopt
their neighbours' label by weighted vote. Recommendations are the most popular products in the
user's cluster, followed by the most popular overall. Every step is linear in the number of
views, with no product-product or user-product cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    explode,
    lit,
    log1p,
    max_by,
    struct,
    when,
    xxhash64,
)

from clicktide import storage
from clicktide.analytics.journeys import filter_complete_clicks
from clicktide.functions.urls import is_product
from clicktide.operators.aggregates import count_by, explode_ranges, top_k
from clicktide.operators.skew import lookup_join
from clicktide.operators.timeline import Timeline, total

_PROPAGATION_ROUNDS = 2
_MIN_VIEWERS_PER_TASTE = 2
_RANKS_PER_RUN = 1_000


def _select_majority_labels(
    votes: DataFrame, key_col: str, weight: Column
) -> DataFrame:
    """Return the ``taste`` label with the highest total weight for each user or product."""
    label_weights = votes.groupBy(key_col, "taste").agg(F.sum(weight).alias("weight"))
    top_label = max_by("taste", struct("weight", "taste")).alias("taste")
    return label_weights.groupBy(key_col).agg(top_label)


def assign_user_tastes(views: DataFrame, stages: storage.Stages) -> DataFrame:
    """Assign each user a ``taste`` from user-product ``views`` and per-product ``viewers``."""
    # Integer weights keep the sums deterministic regardless of task completion order.
    affinity = F.round(100 * log1p("views")).cast("bigint")
    discounted_affinity = F.round(affinity * (1 - 1 / col("viewers"))).cast("bigint")
    initial_votes = views.withColumn("taste", xxhash64("product_url"))
    user_labels = stages.store(
        _select_majority_labels(
            initial_votes, "user_id", col("views") * log1p("viewers")
        )
    )
    for _ in range(_PROPAGATION_ROUNDS):
        product_labels = stages.store(
            _select_majority_labels(
                lookup_join(views, user_labels, ["user_id"]), "product_url", affinity
            )
        )
        stages.release(user_labels)
        user_labels = stages.store(
            _select_majority_labels(
                lookup_join(views, product_labels, ["product_url"]),
                "user_id",
                discounted_affinity,
            )
        )
        stages.release(product_labels)
    return user_labels


def _build_popularity_rankings(views: DataFrame, stages: storage.Stages) -> DataFrame:
    """Rank products by descending viewer count, both within each cluster and overall."""
    cluster_counts = count_by(views, ["taste", "product_url"], "viewers").filter(
        col("viewers") >= _MIN_VIEWERS_PER_TASTE
    )
    overall_counts = count_by(views, [lit(0).alias("taste"), "product_url"], "viewers")
    entries = (
        cluster_counts.withColumn("overall", lit(False))
        .unionByName(overall_counts.withColumn("overall", lit(True)))
        .withColumns({"falling": -col("viewers"), "tie": xxhash64("product_url")})
    )
    ordered = Timeline.of(
        stages.store(entries), ["overall", "taste"], ["falling", "tie"]
    )
    ranked = ordered.scan(rank=total(lit(1))).rows
    return stages.store(ranked.select("overall", "taste", "rank", "product_url"))


def recommend(clicks: DataFrame, places: int = 5) -> DataFrame:
    """Return the top ``places`` unseen products for each user who has viewed a product.

    For a user who has viewed n products, only the first n + ``places`` entries of each ranking
    can be recommended, so reading just those still gives an exact result.
    """
    with storage.Stages("recommendations") as stages:
        return storage.materialize(
            _get_top_unseen_products(clicks, places, stages), "recommendations"
        )


def _get_top_unseen_products(
    clicks: DataFrame, places: int, stages: storage.Stages
) -> DataFrame:
    product_clicks = filter_complete_clicks(clicks).filter(is_product(col("url")))
    views = stages.store(
        count_by(product_clicks, ["user_id", col("url").alias("product_url")], "views")
    )
    viewer_counts = stages.store(count_by(views, ["product_url"], "viewers"))
    weighted_views = lookup_join(views, viewer_counts, ["product_url"])
    clustered_views = lookup_join(
        views, assign_user_tastes(weighted_views, stages), ["user_id"]
    )

    rank_ranges = (
        count_by(clustered_views, ["user_id", "taste"], "seen")
        .withColumn("overall", explode(lit([False, True])))
        .select(
            "user_id",
            "overall",
            when(col("overall"), 0).otherwise(col("taste")).alias("taste"),
            lit(1).cast("bigint").alias("first"),
            (col("seen") + places).alias("last"),
        )
    )
    ranks = explode_ranges(rank_ranges, "first", "last", "rank", _RANKS_PER_RUN)
    candidates = (
        lookup_join(
            ranks,
            _build_popularity_rankings(clustered_views, stages),
            ["overall", "taste", "rank"],
            "inner",
        )
        .join(views, ["user_id", "product_url"], "left_anti")
        .groupBy("user_id", "product_url")
        .agg(F.min(struct("overall", "rank")).alias("standing"))
    )
    top_products = top_k(candidates, ["user_id"], [asc("standing")], places)
    return top_products.select("user_id", "place", "product_url")
