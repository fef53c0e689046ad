"""Data quality checks for raw clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from clicktide.functions.text import utf8_text
from clicktide.operators.click_text import CLICK_FIELDS, get_valid_clicks, parse_clicks
from clicktide.sources.topics import MESSAGE_ID_COLS


def count_verdicts_by_file(lines: DataFrame) -> DataFrame:
    """Return the line count and first line ID for each file and parse verdict."""
    return (
        parse_clicks(lines, "line_text")
        .groupBy("file_name", "verdict")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def reconcile(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return the valid clicks whose counts differ between the files and the topic."""
    messages = records.select(*MESSAGE_ID_COLS, "msg_value").distinct()
    combined_lines = lines.select("line_text", lit(True).alias("in_file")).union(
        messages.select(utf8_text(col("msg_value")), lit(False))
    )
    return (
        get_valid_clicks(parse_clicks(combined_lines, "line_text"))
        .groupBy(*CLICK_FIELDS)
        .agg(
            count_if("in_file").alias("file_count"),
            count_if(~col("in_file")).alias("topic_count"),
        )
        .filter(col("file_count") != col("topic_count"))
    )
