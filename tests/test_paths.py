"""Test frequent paths longer than one look-ahead and sessions that span multiple blocks."""

from clicktide.analytics import paths
from clicktide.plans.journeys import FREQUENT_CLICK_PATHS_SQL, frequent_click_paths
from clicktide.sources.tables import CLICK_LOG, CLICK_SCHEMA
from tests.helpers import assert_matches_sql, add_sequence_numbers, write_table


def test_finds_long_paths_across_block_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(paths, "_BLOCK_STEPS", 5)
    shared_path = [f"./p{i % 13}?x" for i in range(37)]
    sessions = [
        [f"./own{user}", *shared_path[user % 2 : 37 - user // 5]] for user in range(7)
    ]
    clicks = [
        (f"u{n}", url, ts_ms)
        for n, urls in enumerate(sessions)
        for ts_ms, url in enumerate(urls)
    ]
    write_table(CLICK_LOG.path(tmp_path), add_sequence_numbers(clicks), CLICK_SCHEMA)

    paths_df = frequent_click_paths(spark, str(tmp_path))
    assert_matches_sql(paths_df, tmp_path, FREQUENT_CLICK_PATHS_SQL)
    assert max(row.path_length for row in paths_df.collect()) == 36
