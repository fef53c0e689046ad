"""Tests for running aggregates and changelogs, using short streams and hand-computed results."""

from collections import Counter

import pytest

from clicktide.jobs import running, sql, words
from clicktide.plans.stream_sql import url_activity_changelog
from clicktide.session import BROADCAST_BYTES_KEY
from tests.helpers import (
    collect_multiset,
    connect_duckdb,
    in_order,
    add_sequence_numbers,
)

FIVE_CLICKS = add_sequence_numbers(
    [
        ("Mary", "./home", 1000),
        ("Bob", "./cart", 2000),
        ("Mary", "./home", 4000),
        ("Alice", "./home", 3000),
        ("Mary", "./home", 5000),
    ]
)


@pytest.mark.parametrize("batch_rows", [2, 5])
def test_leader_history_breaks_ties_by_latest_arrival(spark, stream, batch_rows):
    for start in range(0, 5, batch_rows):
        stream.add(FIVE_CLICKS[start : start + batch_rows])
    leaders = [
        row[1:] for row in in_order(running.leader_history(spark, stream.run()), "seq")
    ]
    assert leaders == [("Mary", 1), ("Bob", 1), ("Mary", 2), ("Mary", 2), ("Mary", 3)]


def test_counts_continue_across_empty_batch(spark, stream):
    for rows in (FIVE_CLICKS[:2], [], FIVE_CLICKS[2:]):
        stream.add(rows)
    counts = [
        row[2] for row in in_order(running.running_counts(spark, stream.run()), "seq")
    ]
    assert counts == [1, 1, 2, 1, 3]


def test_counts_stay_correct_with_snapshots_and_large_state_filtering(
    spark, stream, configure
):
    configure(BROADCAST_BYTES_KEY, 100)
    users = ["a", None, "b", "a", "c"] * 4
    clicks = add_sequence_numbers((user_id, "u", 0) for user_id in users)
    for start in range(0, len(clicks), 2):
        stream.add(clicks[start : start + 2])
    counts = [
        row[2] for row in in_order(running.running_counts(spark, stream.run()), "seq")
    ]
    assert counts == [
        users[: seq + 1].count(user_id) for seq, user_id in enumerate(users)
    ]
    assert list(stream.checkpoint.glob("carried/totals/_snapshots/batch_id=*"))


def test_current_leader_updates_with_new_input(spark, stream):
    stream.add(FIVE_CLICKS[:2])
    assert running.current_leader(spark, stream.run()).collect() == [("Bob", 1, 1)]
    stream.add(FIVE_CLICKS[2:3])
    stream.add(FIVE_CLICKS[3:4])
    assert running.current_leader(spark, stream.run()).collect() == [("Mary", 2, 2)]


def test_periodic_mean_is_cumulative(spark, stream):
    stream.add(
        add_sequence_numbers(("a", "u", 1000 * second) for second in range(1, 12))
    )
    assert in_order(running.periodic_mean_times(spark, stream.run()), "seq") == [
        ("a", 5, 4, 3000, "1970-01-01 00:00:03.0"),
        ("a", 10, 9, 5500, "1970-01-01 00:00:05.5"),
    ]


def test_timestamp_sum_beyond_int64_does_not_overflow(spark, stream):
    num_clicks = 1_300_000
    end_of_2199_ms = 7_258_118_399_999
    assert num_clicks * end_of_2199_ms > 2**63
    clicks_df = spark.range(num_clicks).selectExpr(
        "id seq", "'a' user_id", "'u' url", f"{end_of_2199_ms} ts_ms"
    )
    clicks_df.write.parquet(str(stream.source / "many"))
    means_df = running.periodic_mean_times(
        spark, stream.run(files_per_batch=None), every=num_clicks
    )
    assert means_df.select("mean_ts_ms").collect() == [(end_of_2199_ms,)]


def test_null_url_emits_insert_but_no_update(spark, stream):
    stream.add(
        add_sequence_numbers(
            [("a", None, 1), ("a", "./home", 2), ("a", None, 3), ("b", "", 4)]
        )
    )
    assert set(collect_multiset(sql.url_count_changes(spark, stream.run()))) == {
        (0, "+I", "a", 0),
        (1, "-U", "a", 0),
        (1, "+U", "a", 1),
        (3, "+I", "b", 1),
    }
    assert not spark.catalog.tableExists(sql.VIEW_NAME)


def test_histogram_drops_empty_buckets(spark, stream):
    stream.add(FIVE_CLICKS[:1])
    assert sql.activity_histogram(spark, stream.run()).collect() == [(1, 1)]
    stream.add(FIVE_CLICKS[2:3])
    assert sql.activity_histogram(spark, stream.run()).collect() == [(2, 1)]


def test_changelog_replay_reproduces_query_result(spark, awkward):
    changes = url_activity_changelog(spark, awkward).collect()
    table = {}
    for change in sorted(changes, key=lambda row: (row.batch_no, row.op != "-U")):
        if change.op == "-U":
            assert table.pop(change.url) == change[3:]
        else:
            assert change.url not in table
            table[change.url] = change[3:]

    expected = connect_duckdb(awkward).sql(
        "SELECT url, count(*), max(ts_ms) FROM click_log GROUP BY url"
    )
    assert table == {row[0]: row[1:] for row in expected.fetchall()}
    assert {change.op for change in changes} == {"+I", "-U", "+U"}


def test_summarize_rejects_unknown_mode(spark, stream):
    with pytest.raises(ValueError, match="mode"):
        sql.summarize(spark, stream.run(), "both")


def test_batch_and_streaming_word_counts_match(spark, stream):
    stream.add_text("hello world\nhello spark\n")
    stream.add_text("hello java")
    expected = {"hello": 3, "world": 1, "spark": 1, "java": 1}

    totals_df = words.count_words(
        spark, str(stream.source), str(stream.folder / "batch")
    )
    pairs_df = spark.read.parquet(str(stream.folder / "batch" / "pairs"))
    assert dict(totals_df.collect()) == expected
    assert collect_multiset(pairs_df) == {
        (word, 1): count for word, count in expected.items()
    }
    assert collect_multiset(words.running_word_counts(spark, stream.run())) == Counter(
        (word, i + 1) for word, count in expected.items() for i in range(count)
    )
