"""Test that user journey reports scale by adding tasks while keeping task size bounded."""

import pytest

from clicktide.plans import journeys
from clicktide.session import CHUNK_ROWS_KEY, TASK_ROWS_KEY
from clicktide.sources.tables import CLICK_SCHEMA
from tests.helpers import assert_matches_sql, get_max_rows_per_task, write_table

PAGES = ["./start", "./ware?id=1", "./basket", "./shelf", "./pay"]

REPORTS = {
    "funnel": (journeys.checkout_funnel, journeys.CHECKOUT_FUNNEL_SQL),
    "transitions": (journeys.url_transitions, journeys.URL_TRANSITIONS_SQL),
}


@pytest.mark.parametrize("kiosk_clicks", [0, 4_000])
@pytest.mark.parametrize("report, sql", REPORTS.values(), ids=REPORTS)
def test_rows_per_task_are_bounded(
    spark, tmp_path, configure, report, sql, kiosk_clicks
):
    configure(TASK_ROWS_KEY, 1_000)
    configure(CHUNK_ROWS_KEY, 250)
    clicks = [
        (
            n,
            "kiosk" if n < kiosk_clicks else f"user{n // 40}",
            PAGES[n * n // 7 % 5],
            9_000 * n,
        )
        for n in range(24_000)
    ]
    write_table(tmp_path / "click_log.parquet", clicks, CLICK_SCHEMA)

    def run_and_check_report():
        assert_matches_sql(report(spark, str(tmp_path)), tmp_path, sql)

    assert get_max_rows_per_task(spark, run_and_check_report) <= 1_000
