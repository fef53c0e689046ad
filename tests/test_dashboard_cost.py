"""Tests that the dashboard scales with click volume by adding tasks of bounded size."""

from clicktide.plans import traffic
from clicktide.session import TASK_ROWS_KEY
from clicktide.sources.tables import CLICK_SCHEMA
from tests.helpers import assert_matches_sql, get_max_rows_per_task, write_table


def test_dashboard_aggregates_bounded_rows_per_task(spark, tmp_path, configure):
    configure(TASK_ROWS_KEY, 500)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    clicks = [
        (n, f"user{n % 997}", f"./page{n % 7}?n={n}", 1_300 * n) for n in range(8_000)
    ]
    write_table(tmp_path / "click_log.parquet", clicks, CLICK_SCHEMA)

    def run_rollup():
        rollup_df = traffic.page_view_rollup(spark, str(tmp_path))
        assert_matches_sql(rollup_df, tmp_path, traffic.PAGE_VIEW_ROLLUP_SQL)

    assert get_max_rows_per_task(spark, run_rollup) <= 1_000
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
