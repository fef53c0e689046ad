"""Verify that each query with a SQL equivalent returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clicktide.plans import (
    cells,
    event_time,
    feeds,
    ingest,
    journeys,
    keyed_logic,
    live,
    recovery,
    relay,
    row_logic,
    running,
    stream_sql,
    topics,
    traffic,
    windows,
    words,
)
from clicktide.session import REPLAY_DELIVERIES_KEY, clone_session
from tests.helpers import LARGE_INPUT_CONF, assert_matches_sql

QUERY_SQL_PAIRS = [
    (cells.word_cell_upsert, cells.WORD_CELL_UPSERT_SQL),
    (cells.last_url_upsert, cells.LAST_URL_UPSERT_SQL),
    (cells.enrich_click_stream, cells.CLICKS_WITH_THEME_SQL),
    (event_time.out_of_order_clicks, event_time.OUT_OF_ORDER_CLICKS_SQL),
    (event_time.click_timers, event_time.CLICK_TIMERS_SQL),
    (event_time.abandoned_basket_alerts, event_time.ABANDONED_BASKET_ALERTS_SQL),
    (event_time.live_shop_alerts, event_time.LIVE_SHOP_ALERTS_SQL),
    (event_time.watermark_delay_tradeoff, event_time.WATERMARK_DELAY_TRADEOFF_SQL),
    (feeds.full_history_join, feeds.FULL_HISTORY_JOIN_SQL),
    (feeds.feed_interval_join, feeds.FEED_INTERVAL_JOIN_SQL),
    (feeds.feed_timeouts, feeds.FEED_TIMEOUTS_SQL),
    (feeds.feed_reply_latency, feeds.FEED_REPLY_LATENCY_SQL),
    (ingest.dedupe_click_stream, ingest.DEDUPE_CLICK_STREAM_SQL),
    (ingest.parse_click_files, ingest.PARSE_CLICK_FILES_SQL),
    (ingest.click_file_quality, ingest.CLICK_FILE_QUALITY_SQL),
    (ingest.backfill_click_merge, ingest.BACKFILL_CLICK_MERGE_SQL),
    (ingest.file_topic_reconcile, ingest.FILE_TOPIC_RECONCILE_SQL),
    (journeys.landing_page_stats, journeys.LANDING_PAGE_STATS_SQL),
    (journeys.url_transitions, journeys.URL_TRANSITIONS_SQL),
    (journeys.checkout_funnel, journeys.CHECKOUT_FUNNEL_SQL),
    (journeys.search_attribution, journeys.SEARCH_ATTRIBUTION_SQL),
    (journeys.concurrent_sessions, journeys.CONCURRENT_SESSIONS_SQL),
    (journeys.daily_retention, journeys.DAILY_RETENTION_SQL),
    (journeys.click_depth, journeys.CLICK_DEPTH_SQL),
    (journeys.frequent_click_paths, journeys.FREQUENT_CLICK_PATHS_SQL),
    (journeys.checkout_reach_probability, journeys.CHECKOUT_REACH_PROBABILITY_SQL),
    (keyed_logic.page_change_events, keyed_logic.PAGE_CHANGE_EVENTS_SQL),
    (keyed_logic.url_view_firings, keyed_logic.URL_VIEW_FIRINGS_SQL),
    (keyed_logic.five_click_blocks, keyed_logic.FIVE_CLICK_BLOCKS_SQL),
    (keyed_logic.feed_latest_request, keyed_logic.FEED_LATEST_REQUEST_SQL),
    (keyed_logic.feed_one_to_one_pairs, keyed_logic.FEED_ONE_TO_ONE_PAIRS_SQL),
    (live.live_user_sessions, live.CLOSED_SESSIONS_SQL),
    (live.live_feed_replies, live.PROMPT_REPLIES_SQL),
    (live.page_silence_alerts, live.PAGE_SILENCE_ALERTS_SQL),
    (recovery.resume_after_failure, recovery.RESUME_AFTER_FAILURE_SQL),
    (recovery.restart_from_saved_point, recovery.RESTART_FROM_SAVED_POINT_SQL),
    (recovery.rescale_from_saved_point, recovery.RESCALE_FROM_SAVED_POINT_SQL),
    (relay.click_file_stream, relay.CLICK_FILE_STREAM_SQL),
    (relay.filter_user_clicks, relay.FILTER_USER_CLICKS_SQL),
    (relay.click_time_columns, relay.CLICK_TIME_COLUMNS_SQL),
    (row_logic.lifecycle_suffix_map, row_logic.LIFECYCLE_SUFFIX_MAP_SQL),
    (row_logic.custom_map_and_filter, row_logic.PRODUCT_VIEWS_SQL),
    (row_logic.custom_tokenizer, row_logic.POSITIONED_TOKENS_SQL),
    (row_logic.custom_reduce_latest_click, row_logic.LATEST_CLICK_SQL),
    (row_logic.custom_accumulator_views_per_visitor, row_logic.VIEWS_PER_VISITOR_SQL),
    (row_logic.custom_window_click_gaps, row_logic.WINDOW_CLICK_GAPS_SQL),
    (row_logic.closed_window_click_gaps, row_logic.CLOSED_WINDOW_CLICK_GAPS_SQL),
    (running.running_user_clicks, running.RUNNING_USER_CLICKS_SQL),
    (running.most_active_user_history, running.MOST_ACTIVE_USER_HISTORY_SQL),
    (running.top_user, running.TOP_USER_SQL),
    (running.every_fifth_click_mean, running.EVERY_FIFTH_CLICK_MEAN_SQL),
    (stream_sql.sql_visit_projection, stream_sql.VISIT_PROJECTION_SQL),
    (stream_sql.sql_user_url_count, stream_sql.USER_URL_COUNT_SQL),
    (stream_sql.user_count_changelog, stream_sql.USER_COUNT_CHANGELOG_SQL),
    (stream_sql.custom_aggregate_changelog, stream_sql.USER_SUMMARY_CHANGELOG_SQL),
    (
        stream_sql.changelog_activity_histogram,
        stream_sql.CHANGELOG_ACTIVITY_HISTOGRAM_SQL,
    ),
    (stream_sql.changelog_join, stream_sql.COUNTS_WITH_LAST_URL_SQL),
    (stream_sql.batch_stream_parity, stream_sql.BATCH_STREAM_PARITY_SQL),
    (topics.topic_consume, topics.TOPIC_CONSUME_SQL),
    (topics.topic_publish_users, topics.TOPIC_PUBLISH_USERS_SQL),
    (topics.topic_to_table_exactly_once, topics.TOPIC_TO_TABLE_EXACTLY_ONCE_SQL),
    (topics.topic_resume_from_offsets, topics.TOPIC_RESUME_FROM_OFFSETS_SQL),
    (topics.topic_partition_watermarks, topics.TOPIC_PARTITION_WATERMARKS_SQL),
    (topics.topic_page_views_to_topic, topics.TOPIC_PAGE_VIEWS_TO_TOPIC_SQL),
    (topics.consumer_group_lag, topics.CONSUMER_GROUP_LAG_SQL),
    (topics.topic_delivery_health, topics.TOPIC_DELIVERY_HEALTH_SQL),
    (traffic.literal_url_watchlist, traffic.URL_WATCHLIST_SQL),
    (traffic.top_urls_sliding, traffic.TOP_URLS_SLIDING_SQL),
    (traffic.window_top_user, traffic.WINDOW_TOP_USER_SQL),
    (traffic.page_view_rollup, traffic.PAGE_VIEW_ROLLUP_SQL),
    (traffic.url_traffic_spikes, traffic.URL_TRAFFIC_SPIKES_SQL),
    (traffic.event_type_hourly_traffic, traffic.EVENT_TYPE_HOURLY_TRAFFIC_SQL),
    (windows.url_page_views, windows.URL_PAGE_VIEWS_SQL),
    (windows.user_window_counts, windows.USER_WINDOW_COUNTS_SQL),
    (windows.short_window_counts, windows.SHORT_WINDOW_COUNTS_SQL),
    (windows.user_window_ts_sum, windows.USER_WINDOW_TS_SUM_SQL),
    (windows.closed_window_counts, windows.CLOSED_WINDOW_COUNTS_SQL),
    (windows.late_click_side_output, windows.LATE_CLICK_SIDE_OUTPUT_SQL),
    (windows.late_correction_merge, windows.LATE_CORRECTION_MERGE_SQL),
    (windows.sliding_user_counts, windows.SLIDING_USER_COUNTS_SQL),
    (windows.user_sessions, windows.USER_SESSIONS_SQL),
    (windows.stream_window_accumulator, windows.WINDOW_URL_CHANGES_SQL),
    (words.batch_word_count, words.BATCH_WORD_COUNT_SQL),
    (words.stream_word_count, words.STREAM_WORD_COUNT_SQL),
    (words.document_word_count, words.DOCUMENT_WORD_COUNT_SQL),
    (words.trending_topic_words, words.TRENDING_TOPIC_WORDS_SQL),
]

# Maps each scenario to its input tables fixture and Spark config overrides.
SCENARIOS = {
    "shop": ("small_tables", {}),
    "awkward": ("awkward", {**LARGE_INPUT_CONF, REPLAY_DELIVERIES_KEY: "2"}),
    "empty": ("empty_tables", {}),
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit all selected comparisons to a thread pool, since small Spark jobs mostly wait."""

    def compare(query, sql, tables, conf):
        assert_matches_sql(query(clone_session(spark, conf), tables), tables, sql)

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            query, sql, situation = map(
                item.callspec.params.get, ("query", "sql", "situation")
            )
            fixture_name, conf = SCENARIOS[situation]
            tables = request.getfixturevalue(fixture_name)
            futures[query, sql, situation] = pool.submit(
                compare, query, sql, tables, conf
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("situation", SCENARIOS)
@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_reference_sql(comparisons, query, sql, situation):
    comparisons[query, sql, situation].result()
