"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from clicktide.analytics.journeys import checkout_funnel, filter_complete_clicks
from clicktide.analytics.traffic import top_urls
from clicktide.models.next_page import page_steps
from clicktide.models.robots import robot_scores
from clicktide.operators.aggregates import count_by
from clicktide.operators.windows import END, WINDOW_START_COL, assign_tumbling_windows
from clicktide.plans import (
    event_time,
    feeds,
    ingest,
    journeys,
    models,
    relay,
    topics,
    traffic,
    words,
)
from clicktide.session import CHUNK_ROWS_KEY
from clicktide.sources.tables import CLICK_LOG
from tests.helpers import collect_multiset


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        event_time.approx_disorder_quantiles,
        feeds.feed_reply_latency,
        ingest.file_topic_reconcile,
        journeys.checkout_funnel,
        journeys.concurrent_sessions,
        journeys.daily_retention,
        journeys.search_attribution,
        models.robot_user_scores,
        relay.click_time_columns,
        topics.consumer_group_lag,
        traffic.window_top_user,
        words.document_word_count,
    ],
)
def test_reports_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, small_tables, as_if_large, explain, query
):
    plan = explain(query(spark, small_tables))
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow|InPandas", plan
    )


def test_sessionization_without_hot_keys_shuffles_clicks_once(
    spark, small_tables, explain
):
    plan = explain(journeys.checkout_funnel(spark, small_tables))
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("report", [checkout_funnel, robot_scores, page_steps])
def test_hot_keys_add_a_second_scan_but_no_second_shuffle(
    spark, awkward, configure, report
):
    clicks_df = CLICK_LOG.read(spark, awkward)
    expected = collect_multiset(report(clicks_df))
    configure(CHUNK_ROWS_KEY, 100)
    actual_df = report(clicks_df)
    assert collect_multiset(actual_df) == expected

    nodes = list(walk_executed_plan(actual_df._jdf.queryExecution().executedPlan()))
    assert sum(node.nodeName().startswith("Scan parquet") for node in nodes) == 2
    shuffled_row_count = sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
        and {"page", "_packed"} & set(node.schema().fieldNames())
    )
    assert shuffled_row_count == filter_complete_clicks(clicks_df).count()


def walk_executed_plan(node):
    """Yield the nodes of an executed plan without descending into reused exchanges."""
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from walk_executed_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from walk_executed_plan(node.plan())
    else:
        yield node
        for i in range(node.children().size()):
            yield from walk_executed_plan(node.children().apply(i))


def test_watchlist_uses_predicate_pushdown_and_column_pruning(
    spark, small_tables, explain
):
    plan = explain(traffic.literal_url_watchlist(spark, small_tables))
    assert "In(url, [./basket,./closed,./pay,./start])" in plan
    assert "ReadSchema: struct<url:string,ts_ms:bigint>" in plan


def test_top_urls_applies_partial_limit_before_shuffle(spark, small_tables, explain):
    pane_counts_df = count_by(
        assign_tumbling_windows(CLICK_LOG.read(spark, small_tables), 10),
        ["url", WINDOW_START_COL, END],
        "views",
    )
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        explain(top_urls(pane_counts_df, 30, 10, 10)),
    )
