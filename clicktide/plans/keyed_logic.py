"""Queries that run custom Python logic in operators with keyed state and timers."""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.times import SECOND_MS
from clicktide.jobs import custom as jobs
from clicktide.operators.keyed_logic import KeyedLogic, KeyState, TwoInputLogic
from clicktide.operators.user_logic import Accumulator
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import replay
from clicktide.sources.tables import CLICK_LOG, LEFT_FEED, RIGHT_FEED


def _emit_page_change(row: NamedTuple, last_url: KeyState) -> Iterator[tuple]:
    if row.url != last_url.value:
        yield row.seq, row.user_id, row.url, last_url.value
        last_url.value = row.url


PAGE_CHANGES = KeyedLogic(
    _emit_page_change,
    "seq bigint, user_id string, url string, previous_url string",
    overwrites="true",
)

PAGE_CHANGE_EVENTS_SQL = """
SELECT seq, user_id, url, lag(url) OVER (PARTITION BY user_id ORDER BY seq) AS previous_url
FROM click_log WHERE user_id IS NOT NULL AND url IS NOT NULL
QUALIFY url IS DISTINCT FROM previous_url
"""


def page_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks whose URL differs from the user's previous URL, tracked in keyed state."""
    return replay(
        spark,
        data_dir,
        jobs.process_clicks,
        CLICK_LOG,
        keys=["user_id"],
        logic=PAGE_CHANGES,
        where="user_id IS NOT NULL AND url IS NOT NULL",
    )


def make_view_count_logic(window_ms: int) -> KeyedLogic:
    """Build logic that counts views per window, emitting and clearing each count at window end."""

    def on_row(row: NamedTuple, state: KeyState) -> None:
        end_ms = (row.ts_ms // window_ms + 1) * window_ms
        views_by_window = state.value = state.value or {}
        views_by_window[end_ms] = views_by_window.get(end_ms, 0) + 1
        state.set_timer(end_ms)

    def on_timer(end_ms: int, state: KeyState) -> Iterator[tuple]:
        url, views = state.key[0], state.value.pop(end_ms)
        yield state.now_ms, url, end_ms - window_ms, end_ms, views
        if not state.value:
            state.clear()

    schema = "now_ms bigint, url string, window_start_ms bigint, window_end_ms bigint, views bigint"
    return KeyedLogic(on_row, schema, on_timer)


URL_VIEW_FIRINGS_SQL = f"""
WITH clicks AS (SELECT *, {sql.bounds(10_000)} FROM {sql.WATERMARKED_CLICKS}),
advances AS (SELECT seq, ts_ms FROM clicks WHERE coalesce(ts_ms > watermark_ms, true))
SELECT url, window_start_ms, window_end_ms,
    CASE WHEN later.seq IS NOT NULL AND past_end.seq IS NOT NULL
        THEN greatest(later.seq, past_end.seq) END AS fired_seq,
    count(*) AS views
FROM clicks
ASOF LEFT JOIN advances AS later ON clicks.seq < later.seq
ASOF LEFT JOIN advances AS past_end ON window_end_ms <= past_end.ts_ms
GROUP BY ALL
"""


def url_view_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per URL and 10-second window using timers; a late click reopens its window."""
    firings = replay(
        spark,
        data_dir,
        jobs.process_with_timers,
        CLICK_LOG,
        keys=["url"],
        logic=make_view_count_logic(10 * SECOND_MS),
        additive=["views"],
    )
    return firings.select(
        "url", "window_start_ms", "window_end_ms", "fired_seq", "views"
    )


def _mean_and_span(times: list[int]) -> tuple[int, int]:
    total = sum(times)
    mean = abs(total) // len(times)
    return mean if total >= 0 else -mean, max(times) - min(times)


BLOCK_TIME_STATS = Accumulator(
    create=list,
    add=lambda times, row: [*times, row.ts_ms],
    result=_mean_and_span,
    schema="mean_ts_ms bigint, span_ms bigint",
)

FIVE_CLICK_BLOCKS_SQL = f"""
SELECT user_id, block_no, max(seq) AS last_seq, CAST(sum(ts_ms) // 5 AS BIGINT) AS mean_ts_ms,
    max(ts_ms) - min(ts_ms) AS span_ms
FROM (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY seq) + 4) // 5 AS block_no
    FROM {sql.TIMED_CLICKS})
GROUP BY user_id, block_no HAVING count(*) = 5
"""


def five_click_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean timestamp and time span of each user's consecutive five-click blocks."""
    return replay(
        spark,
        data_dir,
        jobs.accumulate_click_blocks,
        CLICK_LOG,
        deliveries=2,
        logic=BLOCK_TIME_STATS,
    )


def _on_request(row: NamedTuple, latest: KeyState) -> None:
    is_valid = row.join_key is not None and row.ts_ms is not None
    latest.value = row if is_valid else None


def _on_reply(row: NamedTuple, latest: KeyState) -> Iterator[tuple]:
    if request := latest.value:
        yield row.seq, row.join_key, request.seq, request.tag_name, row.ts_ms - request.ts_ms
    else:
        yield row.seq, row.join_key, None, None, None


LATEST_REQUEST_LOGIC = TwoInputLogic(
    _on_request,
    _on_reply,
    "right_seq bigint, join_key string, left_seq bigint, left_tag string, lag_ms bigint",
    overwrites="side = 'left'",
)

FEED_LATEST_REQUEST_SQL = """
SELECT r.seq AS right_seq, r.join_key, l.seq AS left_seq, l.tag_name AS left_tag,
    r.ts_ms - l.ts_ms AS lag_ms
FROM right_feed AS r LEFT JOIN left_feed AS l ON l.join_key = r.join_key AND l.ts_ms <= r.ts_ms
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY l.ts_ms DESC, l.seq DESC) = 1
"""


def feed_latest_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reply to the latest preceding request, using state shared by both feeds."""
    return replay(
        spark,
        data_dir,
        jobs.process_feeds,
        LEFT_FEED,
        RIGHT_FEED,
        logic=LATEST_REQUEST_LOGIC,
        result_id=["right_seq"],
    )


_NULL_ROW = (None, None, None)


def _build_match_row(
    join_key: str | None, outcome: str, request: tuple, reply: tuple
) -> tuple:
    (*left, request_ts_ms), (*right, reply_ts_ms) = request, reply
    lag_ms = (
        None if None in (request_ts_ms, reply_ts_ms) else reply_ts_ms - request_ts_ms
    )
    return join_key, outcome, *left, *right, lag_ms


def _match_fifo(row: NamedTuple, waiting: KeyState) -> Iterator[tuple]:
    requests, replies = waiting.value or (deque(), deque())
    (requests if row.side == "left" else replies).append(
        (row.seq, row.tag_name, row.ts_ms)
    )
    if requests and replies and row.join_key is not None:
        yield _build_match_row(
            row.join_key, "paired", requests.popleft(), replies.popleft()
        )
    waiting.value = (requests, replies) if requests or replies else None


def _flush_unmatched(waiting: KeyState) -> Iterator[tuple]:
    join_key, (requests, replies) = waiting.key[0], waiting.value
    yield from (
        _build_match_row(join_key, "no_reply", request, _NULL_ROW)
        for request in requests
    )
    yield from (
        _build_match_row(join_key, "no_request", _NULL_ROW, reply) for reply in replies
    )


FIFO_MATCH_LOGIC = TwoInputLogic(
    on_left=_match_fifo,
    on_right=_match_fifo,
    on_end=_flush_unmatched,
    schema=(
        "join_key string, outcome string, left_seq bigint, left_tag string, "
        "right_seq bigint, right_tag string, lag_ms bigint"
    ),
)

FEED_ONE_TO_ONE_PAIRS_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY join_key ORDER BY seq) AS turn FROM left_feed),
r AS (SELECT *, row_number() OVER (PARTITION BY join_key ORDER BY seq) AS turn FROM right_feed)
SELECT coalesce(l.join_key, r.join_key) AS join_key,
    CASE WHEN r.seq IS NULL THEN 'no_reply' WHEN l.seq IS NULL THEN 'no_request' ELSE 'paired' END
        AS outcome,
    l.seq AS left_seq, l.tag_name AS left_tag, r.seq AS right_seq, r.tag_name AS right_tag,
    r.ts_ms - l.ts_ms AS lag_ms
FROM l FULL JOIN r ON l.join_key = r.join_key AND l.turn = r.turn
"""


def feed_one_to_one_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests to replies per key in FIFO order, emitting unmatched rows at end of input."""
    return replay(
        spark,
        data_dir,
        jobs.process_feed_arrivals,
        LEFT_FEED,
        RIGHT_FEED,
        deliveries=2,
        logic=FIFO_MATCH_LOGIC,
        block_turns=1_024,
    )
