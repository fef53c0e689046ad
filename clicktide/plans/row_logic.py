"""Queries that run custom Python logic in the per-row, per-key and window operators."""

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.times import MINUTE_MS
from clicktide.jobs import custom as jobs
from clicktide.jobs.windows import process_closed_windows
from clicktide.operators.aggregates import count_by
from clicktide.operators.user_logic import (
    Accumulator,
    LifecycleMap,
    aggregate_by_key,
    flat_map_rows,
    map_rows,
    process_windows,
)
from clicktide.operators.windows import END, WINDOW_START_COL, assign_tumbling_windows
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import replay
from clicktide.sources.tables import CLICK_LOG, TEXT_LINES

USER_SUFFIX_MAP = LifecycleMap(
    set_up=lambda: "Rich function",
    map=lambda suffix, row: (
        row.seq,
        None if row.user_id is None else row.user_id + suffix,
    ),
    tear_down=lambda suffix: None,
    schema="seq bigint, mapped string",
)

LIFECYCLE_SUFFIX_MAP_SQL = (
    "SELECT seq, user_id || 'Rich function' AS mapped FROM click_log"
)


def lifecycle_suffix_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a suffix to each click's user ID, using a mapper with setup and teardown hooks."""
    return replay(spark, data_dir, jobs.map_clicks, CLICK_LOG, logic=USER_SUFFIX_MAP)


_ID_PARAMETER = re.compile(r"id=([0-9]{1,18})")


def product_id(url: str | None) -> int | None:
    """Extract the first valid ``id`` parameter from a product URL's query string."""
    path, _, query = (url or "").partition("#")[0].partition("?")
    if path == "./ware":
        for parameter in query.split("&"):
            if match := _ID_PARAMETER.fullmatch(parameter):
                return int(match[1])
    return None


PRODUCT_VIEWS_SQL = """
SELECT seq, user_id, CAST(ids[1][4:] AS BIGINT) AS product_id
FROM (
    SELECT *,
        [piece FOR piece IN string_split(split_part(url, '#', 1)[8:], '&')
            IF regexp_full_match(piece, 'id=[0-9]{1,18}')] AS ids
    FROM click_log WHERE starts_with(url, './ware?'))
WHERE len(ids) > 0
"""


def custom_map_and_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product views and their product IDs using a Python map and filter."""
    return map_rows(
        CLICK_LOG.read(spark, data_dir).select("seq", "user_id", "url"),
        lambda row: (row.seq, row.user_id, product_id(row.url)),
        "seq bigint, user_id string, product_id bigint",
        keep=lambda view: view[-1] is not None,
    )


def positioned_tokens(row: NamedTuple) -> list[tuple]:
    trimmed = row.line_text.rstrip(" ")
    if row.line_text and not trimmed:
        return []
    return [
        (row.line_id, position, word)
        for position, word in enumerate(trimmed.split(" "), 1)
    ]


POSITIONED_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(words, 1) AS INT) AS token_no, unnest(words) AS word
FROM (SELECT line_id, {sql.tokens("line_text")} AS words FROM text_lines)
"""


def custom_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into tokens with their positions, using a Python flat map."""
    lines = TEXT_LINES.read(spark, data_dir).select("line_id", "line_text")
    return flat_map_rows(
        lines, positioned_tokens, "line_id bigint, token_no int, word string"
    )


def keep_latest_click(held: NamedTuple, newcomer: NamedTuple) -> tuple:
    latest = held if held.ts_ms > newcomer.ts_ms else newcomer
    return latest._replace(clicks=held.clicks + newcomer.clicks)


LATEST_CLICK_SQL = f"""
SELECT user_id, seq, url, ts_ms, count(*) OVER (PARTITION BY user_id) AS clicks
FROM {sql.TIMED_CLICKS}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts_ms DESC, seq DESC) = 1
"""


def custom_reduce_latest_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest click and click count, using a Python reduce function."""
    latest_clicks = replay(
        spark,
        data_dir,
        jobs.reduce_clicks,
        CLICK_LOG,
        keys=["user_id"],
        rule=keep_latest_click,
        associative=True,
    )
    return latest_clicks.select("user_id", "seq", "url", "ts_ms", "clicks")


# The accumulator is (views, visitors). Input has one row per user, so no set of user IDs is needed.
VIEWS_PER_VISITOR = Accumulator(
    create=lambda: (0, 0),
    add=lambda acc, row: (acc[0] + row.views, acc[1] + (row.user_id is not None)),
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    result=lambda acc: (*acc, acc[0] / acc[1] if acc[1] else None),
    schema="views bigint, visitors bigint, views_per_visitor double",
)

VIEWS_PER_VISITOR_SQL = f"""
SELECT url, {sql.bounds(600_000)}, count(*) AS views, count(DISTINCT user_id) AS visitors,
    count(*) / nullif(count(DISTINCT user_id), 0) AS views_per_visitor
FROM {sql.TIMED_CLICKS} GROUP BY ALL
"""


def custom_accumulator_views_per_visitor(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Accumulate views, visitors and their ratio per URL and 10-minute window in Python."""
    group_keys = ["url", WINDOW_START_COL, END]
    clicks = assign_tumbling_windows(CLICK_LOG.read(spark, data_dir), 10 * MINUTE_MS)
    return aggregate_by_key(
        count_by(clicks, [*group_keys, "user_id"], "views"),
        group_keys,
        VIEWS_PER_VISITOR,
    )


def median_and_longest_gap(
    key: tuple, start_ms: int, end_ms: int, rows: Iterator[NamedTuple]
) -> Iterator[tuple]:
    timestamps, counts = zip(*((row.ts_ms, row.copies) for row in rows))
    clicks = sum(counts)
    median = next(
        ts
        for ts, cum_count in zip(timestamps, accumulate(counts))
        if 2 * cum_count >= clicks
    )
    gaps = [next_ts - ts for ts, next_ts in pairwise(timestamps)]
    yield clicks, median, max(gaps, default=0) if clicks > 1 else None


def click_gaps(clicks: DataFrame, window_ms: int) -> DataFrame:
    schema = "clicks bigint, median_ts_ms bigint, longest_gap_ms bigint"
    click_times = clicks.select("user_id", "ts_ms")
    return process_windows(
        click_times, ["user_id"], window_ms, median_and_longest_gap, schema
    )


def _click_gaps_sql(clicks: str) -> str:
    return f"""
WITH ordered AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id, window_start_ms ORDER BY ts_ms) AS gap
    FROM (SELECT user_id, ts_ms, {sql.bounds(60_000)} FROM {clicks}))
SELECT user_id, window_start_ms, window_end_ms, count(*) AS clicks,
    list(ts_ms ORDER BY ts_ms)[(count(*) + 1) // 2] AS median_ts_ms, max(gap) AS longest_gap_ms
FROM ordered GROUP BY user_id, window_start_ms, window_end_ms
"""


WINDOW_CLICK_GAPS_SQL = _click_gaps_sql(sql.TIMED_CLICKS)


def custom_window_click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median click time and longest gap per user and minute with a full-window function."""
    return click_gaps(CLICK_LOG.read(spark, data_dir), MINUTE_MS)


CLOSED_WINDOW_CLICK_GAPS_SQL = _click_gaps_sql(
    f"(SELECT user_id, ts_ms FROM {sql.windowed_arrivals(60_000, 30_000)} WHERE NOT late)"
)


def closed_window_click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``click_gaps`` to a stream once per window, 30 seconds after the window ends."""
    return replay(
        spark,
        data_dir,
        process_closed_windows,
        CLICK_LOG,
        summarize=click_gaps,
        delay_ms=30_000,
    )
