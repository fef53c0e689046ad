"""Tests for per-click changelogs of user-specified aggregates and for changelog joins."""

from collections import Counter
from itertools import groupby

import pytest

from clicktide.jobs import changelogs
from tests.helpers import connect_duckdb, add_sequence_numbers, write_table

CHANGES_SCHEMA = "batch_no bigint, op string, id string"


@pytest.mark.parametrize("group_by", [["upper(user_id) AS name", "url"], []])
def test_replayed_changelog_matches_batch_query_after_each_click(
    spark, stream, as_if_large, group_by
):
    users = ["a", "A", None]
    urls = ["x", None]
    timestamps = [None, 3, 3, -8, 12]
    clicks = add_sequence_numbers(
        (users[n % 3], urls[n % 4 // 3], timestamps[n % 5]) for n in range(40)
    )
    stream.add(clicks[:17])
    stream.add(clicks[17:])
    aggregates = [
        "count(*) AS n",
        "SUM(DISTINCT ts_ms) AS s",
        "avg(abs(ts_ms)) as mean",
    ]
    changelog_df = changelogs.aggregate_changes(
        spark, stream.run(), group_by, aggregates, "seq <> 5"
    )

    materialized = Counter()
    conn = connect_duckdb(stream.source)
    all_clicks_sql = '(FROM "1" UNION ALL FROM "2")'
    for seq, changes in groupby(
        changelog_df.orderBy("seq").collect(), lambda change: change.seq
    ):
        for change in changes:
            materialized[change[2:]] += -1 if change.op == "-U" else 1
        query = f"SELECT {', '.join(group_by + aggregates)} FROM {all_clicks_sql}"
        expected = conn.sql(
            f"{query} WHERE seq <= {seq} AND seq <> 5 GROUP BY ALL"
        ).fetchall()
        assert materialized == Counter(expected)
    assert seq == 39


def test_rejects_non_incremental_aggregate(spark, stream):
    with pytest.raises(ValueError, match="median"):
        changelogs.aggregate_changes(
            spark, stream.run(), ["url"], ["median(ts_ms) AS m"]
        )


def test_join_handles_matches_updates_and_retractions_in_any_order(
    spark, stream, tmp_path
):
    right_dir = tmp_path / "right"
    right_dir.mkdir()

    def run_join(file_index, left_changes, right_changes):
        stream.add(left_changes, f"{CHANGES_SCHEMA}, a int")
        write_table(
            right_dir / f"{file_index}.parquet",
            right_changes,
            f"{CHANGES_SCHEMA}, b int",
        )
        job = changelogs.join_changelogs
        return set(
            job(
                spark, stream.run(), str(right_dir), "id string", "a int", "b int"
            ).collect()
        )

    inserts = [(0, "+I", "k", 1), (0, "+I", "gone", 1), (0, "+I", None, 1)]
    unmatched = {("k", 1, None), ("gone", 1, None), (None, 1, None)}
    assert run_join(0, inserts, [(0, "+I", None, 5)]) == unmatched
    updates = [(2, "-U", "k", 5), (2, "+U", "k", 6)]
    assert run_join(1, [(1, "-D", "gone", 1)], updates) == {
        ("k", 1, 6),
        (None, 1, None),
    }
    stream.forget_last_commit()
    assert run_join(2, inserts, [(1, "+I", "k", 5)]) == {("k", 1, 6), (None, 1, None)}
    assert run_join(3, [], [(3, "-U", "k", 6)]) == {("k", 1, None), (None, 1, None)}
