"""Epoch-millisecond arithmetic. No result depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Wide enough to add up clock readings without overflow.
EXACT_SUM_TYPE = "decimal(38,0)"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def div(dividend: Column, divisor: Column | int) -> Column:
    """Exact integer division, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_to(ms: Column, step_ms: Column | int) -> Column:
    """The greatest multiple of the step that is not above the time, also before 1970."""
    if isinstance(step_ms, int) and step_ms <= 0:
        raise ValueError(f"a length of time must be positive, not {step_ms}")
    return ms - pmod(ms, lit(step_ms))


def ceil_to(ms: Column, step_ms: int) -> Column:
    """The least multiple of the step that is not below the time."""
    return -floor_to(-ms, step_ms)


def window_end(ms: Column, window_ms: Column | int) -> Column:
    """The exclusive end of the tumbling window that holds the time."""
    return floor_to(ms, window_ms) + window_ms


def utc_date(ms: Column) -> Column:
    return date_from_unix_date(div(floor_to(ms, DAY_MS), DAY_MS).cast("int"))


def utc_clock_ms(clock_time: Column) -> Column:
    """Epoch milliseconds of a zoneless timestamp that shows UTC, dropping any finer digits."""
    seconds = (clock_time - expr(_EPOCH)).cast("decimal(19,6)")
    return floor(seconds * SECOND_MS).cast("bigint")


def time_text(ms: Column) -> Column:
    """UTC text like ``2025-03-04 07:08:09.25``: no trailing zeros, but at least one digit."""
    text = (expr(_EPOCH) + expr("INTERVAL '0.001' SECOND") * ms).cast("string")
    return concat(text, when(ms % SECOND_MS == 0, ".0").otherwise(""))
