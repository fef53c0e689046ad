"""Upserts into the key-value table."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import cells as jobs
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import replay
from clicktide.sources.tables import CLICK_LOG, KV_CELLS, TEXT_LINES

WORD_CELL_UPSERT_SQL = """
WITH puts AS (
    SELECT DISTINCT 'rowkey' AS row_key, 'info' AS col_family, qualifier, '1' AS cell_value
    FROM (SELECT unnest(string_split(line_text, ' ')) AS qualifier FROM text_lines)
    WHERE qualifier <> '')
SELECT * FROM puts
UNION ALL
SELECT row_key, col_family, qualifier, cell_value
FROM kv_cells ANTI JOIN puts USING (row_key, col_family, qualifier)
"""


def word_cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key-value table after upserting every input word through a custom sink."""
    cells_path = KV_CELLS.path(data_dir)
    return replay(
        spark,
        data_dir,
        jobs.put_words,
        TEXT_LINES,
        starting_cells=cells_path,
        file_format="parquet",
    )


LAST_URL_UPSERT_SQL = f"""
SELECT row_key, col_family, qualifier, cell_value, version_ms
FROM (
    SELECT row_key, col_family, qualifier, cell_value, version_ms, NULL AS seq FROM kv_cells
    UNION ALL
    SELECT user_id, 'info', 'last_url', url, ts_ms, seq FROM {sql.COMPLETE_CLICKS})
QUALIFY row_number() OVER (
    PARTITION BY row_key, col_family, qualifier ORDER BY version_ms DESC, seq DESC NULLS LAST) = 1
"""


def last_url_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest URL into the key-value table unless the stored cell is newer."""
    cells_path = KV_CELLS.path(data_dir)
    return replay(
        spark, data_dir, jobs.put_last_urls, CLICK_LOG, starting_cells=cells_path
    )


CLICKS_WITH_THEME_SQL = """
SELECT seq, user_id, url, ts_ms, cell_value, version_ms
FROM click_log
LEFT JOIN kv_cells ON row_key = user_id AND col_family = 'meta' AND qualifier = 'theme'
"""


def enrich_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each click with the user's stored theme, if any."""
    lookup_options = {
        "cells": KV_CELLS.path(data_dir),
        "col_family": "meta",
        "qualifier": "theme",
    }
    return replay(spark, data_dir, jobs.enrich_clicks, CLICK_LOG, **lookup_options)
