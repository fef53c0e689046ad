"""Latency metrics for request and reply feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clicktide import storage
from clicktide.functions.times import EXACT_SUM_TYPE
from clicktide.operators.skew import salted_join
from clicktide.operators.windows import WINDOW_START_COL, assign_tumbling_windows


def reply_latency(requests: DataFrame, replies: DataFrame, window_ms: int) -> DataFrame:
    """Compute the count, mean lag and max lag of request-reply pairs, by window and tags.

    Every request pairs with every reply that shares its join key. Both sides are pre-aggregated
    before the join, so a key with m requests and n replies costs m + n rows instead of m * n.
    """
    decimal_ts = col("ts_ms").cast(EXACT_SUM_TYPE)
    request_stats = (
        assign_tumbling_windows(requests.dropna(subset=["join_key"]), window_ms)
        .groupBy("join_key", WINDOW_START_COL, col("tag_name").alias("left_tag"))
        .agg(
            count("*").alias("requests"),
            F.sum(decimal_ts).alias("request_times"),
            F.min("ts_ms").alias("first_request_ms"),
        )
    )
    reply_stats = (
        replies.dropna(subset=["join_key", "ts_ms"])
        .groupBy("join_key", col("tag_name").alias("right_tag"))
        .agg(
            count("*").alias("replies"),
            F.sum(decimal_ts).alias("reply_times"),
            F.max("ts_ms").alias("last_reply_ms"),
        )
    )
    pair_count = F.sum(col("requests") * col("replies"))
    lag_sum = col("requests") * col("reply_times") - col("replies") * col(
        "request_times"
    )
    return (
        salted_join(
            storage.materialize(request_stats),
            storage.materialize(reply_stats),
            ["join_key"],
        )
        .groupBy(WINDOW_START_COL, "left_tag", "right_tag")
        .agg(
            pair_count.alias("pairs"),
            (F.sum(lag_sum).cast("double") / pair_count).alias("mean_lag_ms"),
            F.max(col("last_reply_ms") - col("first_request_ms")).alias("max_lag_ms"),
        )
    )
