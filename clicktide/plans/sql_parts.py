"""DuckDB SQL fragments shared by the reference queries."""


def floor_to_interval(ts_expr: str, interval_ms: int | str) -> str:
    """Build SQL that rounds a timestamp down to a multiple of the interval."""
    return (
        f"({ts_expr} - (({ts_expr} % {interval_ms}) + {interval_ms}) % {interval_ms})"
    )


def bounds(window_ms: int) -> str:
    """Build SQL for the start and end columns of the tumbling window containing ``ts_ms``."""
    start = floor_to_interval("ts_ms", window_ms)
    return f"{start} AS window_start_ms, {start} + {window_ms} AS window_end_ms"


def utc_date(ts_expr: str) -> str:
    return f"CAST(make_timestamp({ts_expr} * 1000) AS DATE)"


def time_text(ts_expr: str) -> str:
    formatted = f"strftime(make_timestamp(({ts_expr}) * 1000), '%Y-%m-%d %H:%M:%S.%g')"
    return f"regexp_replace({formatted}, '0{{1,2}}$', '')"


def tokens(line_expr: str) -> str:
    trimmed = f"rtrim({line_expr}, ' ')"
    only_spaces = f"{line_expr} <> '' AND {trimmed} = ''"
    return f"CASE WHEN {only_spaces} THEN [] ELSE string_split({trimmed}, ' ') END"


# Regexes for hex-encoded UTF-8: a continuation byte and the prefixes of 3- and 4-byte sequences.
_UTF8_CONTINUATION = "(?:[89AB].)"
_UTF8_3_BYTE_PREFIX = f"(?:E0[AB].|E[1-9A-CEF]{_UTF8_CONTINUATION}|ED[89].)"
_UTF8_4_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION}|F48.)"
_UTF8_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|{_UTF8_3_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_4_BYTE_PREFIX}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
_UTF8_SEQUENCE = f"{_UTF8_VALID_SEQUENCE}|{_UTF8_3_BYTE_PREFIX}|{_UTF8_4_BYTE_PREFIX}{_UTF8_CONTINUATION}?|.."


def decode_utf8(bytes_expr: str) -> str:
    """Build SQL that decodes bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    sanitized_hex = (
        f"[CASE WHEN regexp_full_match(piece, '{_UTF8_VALID_SEQUENCE}') THEN piece ELSE 'EFBFBD' END "
        f"FOR piece IN regexp_extract_all(hex({bytes_expr}), '{_UTF8_SEQUENCE}')]"
    )
    decoded = f"decode(unhex(coalesce(array_to_string({sanitized_hex}, ''), '')))"
    return f"CASE WHEN {bytes_expr} IS NOT NULL THEN {decoded} END"


def parsed(relation: str) -> str:
    """Build SQL that parses ``line_text`` into the three click fields, dropping malformed rows."""
    pattern = "(?s)^([^,]*),(.*), *(-?[0-9]{1,13}) *$"
    return f"""(
    SELECT * FROM (
        SELECT *,
            trim(regexp_extract(line_text, '{pattern}', 1), ' ') AS user_id,
            trim(regexp_extract(line_text, '{pattern}', 2), ' ') AS url,
            TRY_CAST(regexp_extract(line_text, '{pattern}', 3) AS BIGINT) AS ts_ms
        FROM {relation})
    WHERE user_id <> '' AND url <> '')"""


PAGE = "regexp_extract(url, '^[^?#]*')"

MESSAGES = "(SELECT DISTINCT * FROM topic_records)"

TOPIC_CLICKS = parsed(
    f"(SELECT {decode_utf8('msg_value')} AS line_text FROM {MESSAGES} WHERE topic = 'clicks')"
)

TIMED_CLICKS = "(SELECT * FROM click_log WHERE ts_ms IS NOT NULL)"

WATERMARKED_CLICKS = f"""(
    SELECT *,
        max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS watermark_ms
    FROM {TIMED_CLICKS})"""

SLIDING_CLICKS = f"""(
    SELECT *,
        {floor_to_interval("ts_ms", 1_200_000)} - 1200000 * back AS window_start_ms,
        window_start_ms + 3600000 AS window_end_ms
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM {TIMED_CLICKS}))"""

COMPLETE_CLICKS = f"""(
    SELECT *, {PAGE} AS page FROM click_log
    WHERE user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL)"""

SESSION_CLICKS = f"""(
    SELECT *, sum(opens) OVER in_order AS session_no, row_number() OVER in_order AS click_no
    FROM (
        SELECT *,
            CASE WHEN ts_ms - lag(ts_ms) OVER by_user <= 60000 THEN 0 ELSE 1 END AS opens
        FROM {COMPLETE_CLICKS}
        WINDOW by_user AS (PARTITION BY user_id ORDER BY ts_ms, seq))
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts_ms, seq))"""

TRANSITIONS = f"""(
    SELECT url AS from_url, lead(url) OVER visit AS to_url, lead(ts_ms) OVER visit - ts_ms AS dwell
    FROM {SESSION_CLICKS}
    WINDOW visit AS (PARTITION BY user_id, session_no ORDER BY click_no))"""


def windowed_arrivals(window_ms: int, delay_ms: int = 0) -> str:
    """Build SQL for timestamped clicks with their watermark, window bounds and ``late`` flag."""
    return f"""(
    SELECT *, {bounds(window_ms)},
        coalesce(window_end_ms + {delay_ms} <= watermark_ms, false) AS late
    FROM {WATERMARKED_CLICKS})"""


def user_sessions(relation: str) -> str:
    """Build SQL that sessionizes timestamped clicks with a one-minute inactivity gap."""
    return f"""
WITH marked AS (
    SELECT *,
        CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) <= 60000
            THEN 0 ELSE 1 END AS opens
    FROM {relation})
SELECT user_id, min(ts_ms) AS session_start_ms, max(ts_ms) + 60000 AS session_end_ms,
    count(*) AS clicks
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS session_no FROM marked)
GROUP BY user_id, session_no
"""
