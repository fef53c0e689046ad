"""Test that skew-aware operators split hot keys and match their standard Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, last, lit

from clicktide.operators.aggregates import explode_ranges
from clicktide.operators.event_time import is_late, with_lateness, with_watermark
from clicktide.operators.sizing import near, bloom_filter_by_keys
from clicktide.operators.skew import (
    Salting,
    anti_join,
    can_broadcast,
    lookup_join,
    salted_join,
)
from clicktide.operators.time_joins import as_of_join
from clicktide.operators.timeline import (
    Timeline,
    find_split_points,
    highest,
    latest,
    lowest,
    total,
)
from clicktide.session import BROADCAST_BYTES_KEY, CHUNK_ROWS_KEY, get_max_chunks
from clicktide.sources.literals import create_dataframe
from tests.helpers import collect_multiset


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + ["", "a", "b"]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, -5, 0, 0, seq]),
            seq,
            rng.choice([None, None, -3, seq]),
        )
        for seq in range(-300, 300)
    ]
    return create_dataframe(
        spark, rows, "key string, time bigint, seq bigint, value bigint"
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("backward", [False, True])
def test_timeline_scans_match_window_functions(skewed, as_if_large, keys, backward):
    timeline = Timeline.of(skewed, keys, ["time", "seq"])
    assert timeline.hot_keys
    ordered_timeline = timeline.reversed() if backward else timeline
    first_aggs = {
        "sum": total("value"),
        "low": lowest("value"),
        "last": latest("value").before(),
    }
    second_aggs = {"high": highest("sum").before()}

    order_by = [desc("time"), desc("seq")] if backward else ["time", "seq"]
    running_window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "sum": F.sum("value").over(running_window),
            "low": F.min("value").over(running_window),
            "last": last("value", ignorenulls=True).over(preceding_window),
        }
    ).withColumn("high", F.max("sum").over(preceding_window))
    assert collect_multiset(
        ordered_timeline.scan(**first_aggs).scan(**second_aggs).rows
    ) == collect_multiset(expected_df)
    assert collect_multiset(
        ordered_timeline.scan_chain(first_aggs, second_aggs)
    ) == collect_multiset(expected_df)


def test_chunk_size_is_bounded_when_many_rows_share_key_and_time(spark, configure):
    configure(CHUNK_ROWS_KEY, 100)
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key",
        "IF(id % 3 = 0, 0, id) AS time",
        "id * id AS seq",
    )
    split_points = find_split_points(df, ["key"], ["time", "seq"])
    timeline = Timeline.of(df, ["key"], ["time", "seq"], split_points)
    max_chunk_size = (
        timeline.pieces.groupBy(*timeline.groups).count().agg(F.max("count")).first()[0]
    )

    assert len(timeline.hot_keys) == 1
    assert len(split_points) <= get_max_chunks(spark)
    assert max_chunk_size <= 2 * 60_000 / get_max_chunks(spark)


@pytest.mark.parametrize(
    "window_ms, delay_ms, reached_ms", [(10, 0, None), (7, 25, -40), (50, 3, 200)]
)
def test_lateness_from_window_summaries_matches_watermark_lateness(
    spark, window_ms, delay_ms, reached_ms
):
    rng = random.Random(2)
    rows = [
        (seq, rng.choice([None, seq, seq, seq - rng.randrange(80)]))
        for seq in range(-200, 400)
    ]
    clicks_df = create_dataframe(spark, rows, "seq bigint, ts_ms bigint")
    actual_df = with_lateness(clicks_df, window_ms, delay_ms, reached_ms).select(
        "seq", "late"
    )
    expected_df = with_watermark(clicks_df, reached_ms).select(
        "seq", is_late(window_ms, delay_ms)
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


def test_timeline_scales_to_many_split_points(spark):
    split_points = [(0, 2 * i) for i in range(20_000)]
    running_count_df = (
        Timeline.of(spark.range(50_000), [], ["id"], split_points)
        .scan(rows=total(lit(1)))
        .rows
    )
    assert running_count_df.filter("rows = id + 1").count() == 50_000


def test_keys_below_chunk_size_are_not_split(skewed):
    assert find_split_points(skewed, ["key"], ["seq"]) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    right_rows = [
        ("hot", 1),
        ("hot", 1),
        (None, 2),
        ("c", 3),
        *(("a", i) for i in range(40)),
    ]
    right_df = create_dataframe(spark, right_rows, "key string, other int")
    assert collect_multiset(
        salted_join(skewed, right_df, ["key"], how)
    ) == collect_multiset(skewed.join(right_df, "key", how))


def test_salting_splits_whichever_side_is_skewed(spark, configure):
    configure(CHUNK_ROWS_KEY, 100)

    def create_keys_df(**rows_per_key):
        rows = [(key,) for key, count in rows_per_key.items() for _ in range(count)]
        return create_dataframe(spark, rows, "key string")

    salting = Salting.measure(
        ["key"],
        create_keys_df(a=800, b=1, c=40, d=3),
        create_keys_df(a=1, b=500, c=40, d=3),
    )
    assert sorted(salting.grids.values()) == [(1, 8), (4, 4), (8, 1)]


def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, skewed, as_if_large, configure
):
    lookup_df = create_dataframe(
        spark, [("hot", "x" * 1_000)], "key string, label string"
    )
    expected = collect_multiset(skewed.join(lookup_df, "key", "left"))
    for threshold_bytes, should_broadcast in ((500, False), (5_000, True)):
        configure(BROADCAST_BYTES_KEY, threshold_bytes)
        assert can_broadcast(lookup_df) is should_broadcast
        assert collect_multiset(lookup_join(skewed, lookup_df, ["key"])) == expected


def test_anti_join_is_null_safe(spark):
    df = create_dataframe(spark, [(None,), ("",), ("a",)], "key string")
    assert anti_join(df, df.filter("key IS NULL OR key = 'a'"), ["key"]).collect() == [
        ("",)
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_the_nearest_row(skewed, as_if_large, forward):
    left_df = skewed.filter("seq % 2 = 0").select("key", "time", "seq")
    right_df = skewed.filter("seq % 7 = 0").selectExpr(
        "key", "time", "seq AS other_seq"
    )
    valid_right_rows = [
        right_row for right_row in right_df.collect() if None not in tuple(right_row)
    ]

    def find_nearest_seq(key, time):
        sign = -1 if forward else 1
        candidates = [
            (sign * right_row.time, sign * right_row.other_seq)
            for right_row in valid_right_rows
            if time is not None
            and right_row.key == key
            and sign * right_row.time <= sign * time
        ]
        return sign * max(candidates)[1] if candidates else None

    joined_rows = as_of_join(
        left_df, right_df, ["key"], "time", "other_seq", forward
    ).collect()
    assert len(joined_rows) == left_df.count()
    assert [row.other_seq for row in joined_rows] == [
        find_nearest_seq(row.key, row.time) for row in joined_rows
    ]


def test_explode_ranges_fully_expands_long_ranges(spark):
    ranges_df = create_dataframe(
        spark, [("a", 3, 27), ("b", 1, 1)], "key string, first int, last int"
    )
    exploded_df = explode_ranges(
        ranges_df, "first", "last", "number", run_length=5
    ).select("key", "number")
    assert sorted(exploded_df.collect()) == [
        *(("a", n) for n in range(3, 28)),
        ("b", 1),
    ]


@pytest.mark.parametrize(
    "values", [[], [0], [-400, 5, 6, 399], list(range(-500, 500, 17))]
)
def test_range_pruning_retains_all_requested_values(spark, values):
    requested_df = create_dataframe(
        spark, [(None,), *((value,) for value in values)], "id bigint"
    )
    retained_ids = {
        row.id
        for row in near(spark.range(-500, 500), requested_df, "id", width=10).collect()
    }
    assert set(values) <= retained_ids
    assert len(retained_ids) < 900


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large
):
    stored_df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    requested_df = stored_df.filter("key IS NULL OR key < 2000")
    retained_keys = {
        row.key
        for row in bloom_filter_by_keys(stored_df, requested_df, ["key"]).collect()
    }
    assert {None, *range(1, 2_000)} <= retained_keys
    assert len(retained_keys) < 3_000


@pytest.mark.parametrize("rows", [2, 60], ids=["plain", "salted"])
def test_salted_join_preserves_input_columns_named_like_salt_columns(
    spark, as_if_large, rows
):
    left_df = spark.range(rows).selectExpr("0 AS key", "id AS _left_salt")
    right_df = spark.range(1).selectExpr("0 AS key", "'own' AS _RIGHT_SALT")
    joined_df = salted_join(left_df, right_df, ["key"])
    assert sorted(joined_df.collect()) == [(0, i, "own") for i in range(rows)]
