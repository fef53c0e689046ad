"""Click ingestion, parsing, validation and merging."""

from pyspark.sql import DataFrame, SparkSession

from clicktide import storage
from clicktide.analytics.quality import reconcile, count_verdicts_by_file
from clicktide.jobs import ingest as jobs
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import replay, text_folder
from clicktide.sources.tables import CLICK_LINES, CLICK_LOG, TOPIC_RECORDS


def click_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click table after two incremental loads, with event and ingestion times."""
    return replay(spark, data_dir, jobs.load_clicks, CLICK_LOG, deliveries=2)


def compact_click_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date-partitioned click table, compacted mid-stream and again at the end."""
    return replay(spark, data_dir, jobs.compact_clicks, CLICK_LOG, deliveries=2)


DEDUPE_CLICK_STREAM_SQL = """
SELECT * FROM click_log
QUALIFY ts_ms IS NULL OR row_number() OVER (PARTITION BY user_id, url, ts_ms ORDER BY seq) = 1
"""


def dedupe_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the click stream by dropping redelivered clicks."""
    return replay(spark, data_dir, jobs.drop_resent_clicks, CLICK_LOG, deliveries=2)


PARSE_CLICK_FILES_SQL = (
    f"SELECT file_name, user_id, url, ts_ms FROM {sql.parsed('click_lines')}"
)


def parse_click_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw files into typed clicks and quarantine invalid lines."""
    with text_folder(spark, data_dir, CLICK_LINES) as source_dir:
        return jobs.parse_files(
            spark, source_dir, storage.create_temp_folder(spark, "parsed")
        )


CLICK_FILE_QUALITY_SQL = """
SELECT file_name,
    CASE
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN len(fields) < 3 THEN 'few_fields'
        WHEN trim(fields[1], ' ') = '' THEN 'no_user'
        WHEN len(fields) = 3 AND trim(fields[2], ' ') = '' THEN 'no_url'
        WHEN NOT regexp_full_match(fields[-1], ' *-?[0-9]{1,13} *') THEN 'bad_time'
        ELSE 'ok'
    END AS verdict,
    count(*) AS line_count, min(line_id) AS first_line_id
FROM (SELECT *, string_split(line_text, ',') AS fields FROM click_lines)
GROUP BY ALL
"""


def click_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's valid lines, and its invalid lines by failure reason."""
    return count_verdicts_by_file(CLICK_LINES.read(spark, data_dir))


BACKFILL_CLICK_MERGE_SQL = f"""
SELECT 'log' AS origin, seq AS source_id, user_id, url, ts_ms FROM click_log
UNION ALL
SELECT 'file', min(line_id), user_id, url, ts_ms
FROM {sql.parsed("click_lines")} ANTI JOIN click_log USING (user_id, url, ts_ms)
GROUP BY user_id, url, ts_ms
"""


def backfill_click_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the click log with clicks found only in the raw files."""
    output_dir = storage.create_temp_folder(spark, "backfill")
    return jobs.backfill(
        spark, CLICK_LOG.path(data_dir), CLICK_LINES.path(data_dir), output_dir
    )


FILE_TOPIC_RECONCILE_SQL = f"""
SELECT user_id, url, ts_ms,
    count(*) FILTER (in_file) AS file_count, count(*) FILTER (NOT in_file) AS topic_count
FROM (
    SELECT user_id, url, ts_ms, true AS in_file FROM {sql.parsed("click_lines")}
    UNION ALL
    SELECT user_id, url, ts_ms, false FROM {sql.TOPIC_CLICKS})
GROUP BY ALL HAVING file_count <> topic_count
"""


def file_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks whose counts differ between the raw files and the click topic."""
    topic_df = TOPIC_RECORDS.read(spark, data_dir).filter("topic = 'clicks'")
    return reconcile(CLICK_LINES.read(spark, data_dir), topic_df)
