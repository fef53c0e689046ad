"""Parse raw ``user, url, milliseconds`` text into typed click records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    length,
    struct,
    substr,
    substring_index,
    trim,
    when,
)

CLICK_FIELDS = ("user_id", "url", "ts_ms")
OK = "ok"


def parse_clicks(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``user_id``, ``url``, ``ts_ms`` and ``verdict`` columns; malformed text never raises.

    Each line is split at its first and last comma, so commas in between belong to the URL, and
    the fields are trimmed. ``verdict`` is ``ok`` or the first validation error found:
    ``missing``, ``blank``, ``few_fields``, ``no_user``, ``no_url`` or ``bad_time``.
    """
    line = col(text_col)
    raw_user = substring_index(line, ",", 1)
    raw_ts = substring_index(line, ",", -1)
    url_length = length(line) - length(raw_user) - length(raw_ts) - 2
    trimmed_ts = trim(raw_ts)
    fields = struct(
        trim(raw_user),
        when(url_length >= 0, trim(substr(line, length(raw_user) + 2, url_length))),
        when(trimmed_ts.rlike(r"\A-?[0-9]{1,13}\z"), trimmed_ts.try_cast("bigint")),
    )
    verdict = (
        when(line.isNull(), "missing")
        .when(trim(line) == "", "blank")
        .when(isnull("url"), "few_fields")
        .when(col("user_id") == "", "no_user")
        .when(col("url") == "", "no_url")
        .when(isnull("ts_ms"), "bad_time")
        .otherwise(OK)
    )
    # A generator blocks predicate pushdown, so filtering on the verdict parses each line only once.
    parsed_df = df.select("*", inline(array(fields)).alias(*CLICK_FIELDS))
    return parsed_df.withColumn("verdict", verdict)


def get_valid_clicks(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("verdict") == OK).drop("verdict")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their original columns and the verdict as ``reason``."""
    invalid_df = parsed_df.filter(col("verdict") != OK)
    return invalid_df.drop(*CLICK_FIELDS).withColumnRenamed("verdict", "reason")
