"""Tests for operators that run user-defined logic, beyond what the built-in queries use."""

from dataclasses import replace

import pytest
from pyspark.errors import PythonException, StreamingQueryException

from clicktide.jobs import custom
from clicktide.operators.keyed_logic import (
    KeyedLogic,
    TwoInputLogic,
    extract_results,
    run_keyed_logic,
)
from clicktide.operators.user_logic import (
    Accumulator,
    LifecycleMap,
    aggregate_by_key,
    map_rows,
    map_with_lifecycle,
    process_windows,
    reduce_by_key,
)
from clicktide.plans.keyed_logic import FIFO_MATCH_LOGIC, make_view_count_logic
from clicktide.sources.literals import create_dataframe
from clicktide.sources.tables import CLICK_SCHEMA
from tests.helpers import in_order, add_sequence_numbers


@pytest.fixture
def letters(spark):
    rows = add_sequence_numbers(
        (None if n % 5 else "b", chr(ord("a") + n % 26), n) for n in range(200)
    )
    return rows, create_dataframe(spark, rows[::-1], CLICK_SCHEMA)


def test_map_rows_preserves_bigint_precision_with_nulls(spark):
    df = create_dataframe(spark, [(2**62 + 1,), (None,)], "number bigint").coalesce(1)
    mapped_df = map_rows(
        df, lambda row: (row.number, repr(row.number)), "number bigint, seen string"
    )
    assert mapped_df.collect() == [(2**62 + 1, str(2**62 + 1)), (None, "None")]


def test_map_rows_rejects_wrong_field_count(spark):
    with pytest.raises(PythonException):
        map_rows(spark.range(1), lambda row: (1, 2), "number bigint").collect()


def test_setup_and_teardown_run_even_if_task_fails(spark, tmp_path):
    log_path = tmp_path / "log"

    def set_up():
        file = log_path.open("w")
        file.write("up ")
        return file

    def divide(file, row):
        file.write(f"{row.id} ")
        return (1 // (2 - row.id),)

    def tear_down(file):
        file.write("down")
        file.close()

    logic = LifecycleMap(set_up, divide, tear_down, "number bigint")
    assert map_with_lifecycle(spark.range(2).coalesce(1), logic).collect() == [
        (0,),
        (1,),
    ]
    assert log_path.read_text() == "up 0 1 down"
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        map_with_lifecycle(spark.range(4).coalesce(1), logic).collect()
    assert log_path.read_text() == "up 0 1 2 down"


def test_chunked_associative_reduce_preserves_order(letters, as_if_large):
    rows, df = letters

    def concat_urls(acc, row):
        return acc._replace(url=acc.url + row.url)

    reduced_df = reduce_by_key(df, ["user_id"], "seq", concat_urls, associative=True)
    expected = {
        user: "".join(row[2] for row in rows if row[1] == user) for user in (None, "b")
    }
    assert dict(reduced_df.select("user_id", "url").collect()) == expected


def test_hot_key_is_not_split_unless_reducer_is_declared_associative(spark):
    df = spark.range(200_000).selectExpr("0 AS key", "id AS seq", "1 AS c")
    reduced_df = reduce_by_key(
        df, ["key"], "seq", lambda acc, _: acc._replace(c=acc.c + 1)
    )
    assert reduced_df.first().c == 200_000


def test_non_associative_reducer_is_applied_sequentially(spark, stream, as_if_large):
    clicks = add_sequence_numbers(("a", "u", ts_ms) for ts_ms in range(1, 41))
    stream.add(clicks[:20])
    stream.add(clicks[20:])
    reduced_df = custom.reduce_clicks(
        spark,
        stream.run(),
        ["url"],
        lambda acc, row: acc._replace(ts_ms=acc.ts_ms - row.ts_ms),
    )
    assert reduced_df.first().ts_ms == 1 - sum(range(2, 41))


def test_accumulator_results_match_with_and_without_merge(letters):
    distinct_urls = Accumulator(
        create=set,
        add=lambda acc, row: acc | {row.url},
        merge=set.union,
        result=lambda acc: (len(acc),),
        schema="urls int",
    )
    for logic in (distinct_urls, replace(distinct_urls, merge=None)):
        counts_df = aggregate_by_key(letters[1], ["user_id"], logic)
        assert dict(counts_df.collect()) == {None: 26, "b": 26}


def test_window_function_receives_key_bounds_and_time_ordered_rows(spark):
    df = create_dataframe(
        spark, [("a", 9), ("a", -1), ("a", 2), ("a", 9)], "key string, ts_ms bigint"
    )

    def describe_window(key, start_ms, end_ms, rows):
        yield (
            f"{key} {start_ms} {end_ms} {[(row.ts_ms, row.copies) for row in rows]}",
        )

    result_df = process_windows(df, ["key"], 10, describe_window, "text string")
    assert sorted(row.text for row in result_df.collect()) == [
        "('a',) -10 0 [(-1, 1)]",
        "('a',) 0 10 [(2, 1), (9, 2)]",
    ]


@pytest.mark.parametrize("overwrites", [None, "url IN ('c', 'x')"])
def test_value_state_is_consistent_with_and_without_chunking(
    letters, as_if_large, overwrites
):
    def on_row(row, state):
        yield row.seq, state.value
        if row.url == "c":
            state.value = row.seq
        elif row.url == "x":
            state.clear()

    rows, df = letters
    state_by_user, expected = {}, []
    for seq, user_id, url, _ in rows:
        expected.append((seq, state_by_user.get(user_id)))
        if url in "cx":
            state_by_user[user_id] = seq if url == "c" else None

    logic = KeyedLogic(on_row, "seq bigint, value bigint", overwrites=overwrites)
    output_df = run_keyed_logic(df, ["user_id"], ["seq"], logic)
    assert in_order(extract_results(output_df, logic), "seq") == expected


def test_cleared_state_stays_cleared_in_later_batches(spark, stream):
    def toggle_state(row, state):
        yield row.seq, state.value
        state.value = None if state.value else "set"

    for click in add_sequence_numbers([("a", "u", 0)] * 3):
        stream.add([click])
    logic = KeyedLogic(toggle_state, "seq bigint, value string")
    result_df = custom.process_clicks(spark, stream.run(), ["user_id"], logic)
    assert in_order(result_df, "seq") == [(0, None), (1, "set"), (2, None)]


def test_timer_fires_for_idle_key_and_can_register_another(spark, stream):
    def on_row(row, state):
        if row.user_id == "idle":
            state.set_timer(row.ts_ms + 10)

    def on_timer(time_ms, state):
        yield state.now_ms, time_ms
        if time_ms < 30:
            state.set_timer(time_ms + 10)

    stream.add(
        add_sequence_numbers([("idle", "u", 0), ("idle", "u", 0), ("busy", "u", 9)])
    )
    stream.add(
        add_sequence_numbers([("busy", "u", 10), ("busy", "u", 25)], first_seq=3)
    )
    logic = KeyedLogic(on_row, "now_ms bigint, time_ms bigint", on_timer)
    fired_df = custom.process_with_timers(
        spark, stream.run(end_of_input=True), ["user_id"], logic
    )
    assert in_order(fired_df, "time_ms") == [(10, 3), (20, 4), (30, None)]


def test_state_is_sharded_only_for_hot_keys(spark, stream, as_if_large):
    stream.add(add_sequence_numbers([("a", "hot", 0)] * 100 + [("a", "cold", 0)] * 5))
    custom.process_with_timers(
        spark, stream.run(), ["url"], make_view_count_logic(10), ["views"]
    )
    state_df = spark.read.parquet(
        f"{stream.run().state_path('keyed')}/_changes/batch_id=0"
    )
    shards_per_url = dict(state_df.groupBy("url").count().collect())
    assert shards_per_url["cold"] == 1 and shards_per_url["hot"] > 8


@pytest.mark.parametrize("overwrites", [None, "side = 'left'"])
def test_late_request_retracts_unmatched_reply(spark, feeds, overwrites):
    def on_request(row, request_seen):
        request_seen.value = True

    def on_reply(row, request_seen):
        if not request_seen.value:
            yield (row.seq,)

    logic = TwoInputLogic(on_request, on_reply, "seq bigint", overwrites)
    feeds.add(replies=[(0, "k", "done", 1), (1, "k", "done", 9), (2, None, "done", 9)])
    feeds.add(requests=[(0, "k", "web", 5)])
    feeds.add(replies=[(3, "k", "done", 20)])
    unmatched_df = feeds.run(
        spark, custom.process_feeds, logic=logic, result_id=["seq"]
    )
    assert in_order(unmatched_df, "seq") == [(0,), (2,)]


def test_list_state_persists_across_batches_and_order_is_enforced_per_feed(
    spark, feeds
):
    def collect_outcomes():
        pairs_df = feeds.run(
            spark, custom.process_feed_arrivals, logic=FIFO_MATCH_LOGIC
        )
        return in_order(pairs_df.select("outcome", "left_seq", "right_seq"), "left_seq")

    feeds.add(requests=[(70, "k", "web", 0), (71, "k", "web", 0)])
    feeds.add(replies=[(1, "k", "done", 0)])
    assert collect_outcomes() == [("paired", 70, 1)]
    feeds.add(requests=[(69, "k", "web", 0)])
    with pytest.raises(StreamingQueryException, match="seq 69 came after 71"):
        collect_outcomes()
