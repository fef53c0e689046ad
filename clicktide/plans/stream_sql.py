"""SQL queries over the click stream and changelogs of their results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clicktide.jobs import changelogs
from clicktide.jobs import sql as jobs
from clicktide.sources.replay import replay, create_temp_run
from clicktide.sources.tables import CLICK_LOG
from clicktide.streaming.runs import StreamRun

VISIT_PROJECTION_SQL = "SELECT url, user_id FROM click_log"


def sql_visit_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each click's URL and user with SQL, without registering the stream as a view."""
    sql = "SELECT url, user_id FROM {clicks}"
    return replay(spark, data_dir, jobs.append_query, CLICK_LOG, sql=sql)


USER_URL_COUNT_SQL = (
    "SELECT user_id, count(url) AS url_count FROM click_log GROUP BY user_id"
)


def sql_user_url_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of URL counts per user from a streaming SQL query."""
    sql = f"SELECT user_id, COUNT(url) AS url_count FROM {jobs.VIEW_NAME} GROUP BY user_id"
    return replay(
        spark,
        data_dir,
        jobs.maintain_query,
        CLICK_LOG,
        deliveries=2,
        sql=sql,
        keys=["user_id"],
    )


USER_COUNT_CHANGELOG_SQL = """
WITH counted AS (
    SELECT seq, user_id, url, count(*) OVER so_far AS click_no, count(url) OVER so_far AS url_count
    FROM click_log WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)),
updates AS (SELECT * FROM counted WHERE click_no > 1 AND url IS NOT NULL)
SELECT seq, '+I' AS op, user_id, url_count FROM counted WHERE click_no = 1
UNION ALL SELECT seq, '-U', user_id, url_count - 1 FROM updates
UNION ALL SELECT seq, '+U', user_id, url_count FROM updates
"""


def user_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of URL counts per user, as inserts and before/after update pairs."""
    return replay(spark, data_dir, jobs.url_count_changes, CLICK_LOG, deliveries=2)


def url_activity_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-batch changelog of a SQL query for views and latest click time per URL."""
    sql = f"SELECT url, COUNT(*) AS views, MAX(ts_ms) AS last_ts_ms FROM {jobs.VIEW_NAME} GROUP BY url"
    return replay(
        spark,
        data_dir,
        jobs.query_changes,
        CLICK_LOG,
        deliveries=2,
        sql=sql,
        keys=["url"],
    )


USER_SUMMARY_CHANGELOG_SQL = """
WITH marked AS (
    SELECT *, url IS NOT NULL AND seq = min(seq) OVER (PARTITION BY user_id, url) AS is_new_url
    FROM click_log),
summed AS (
    SELECT seq, user_id, {
        distinct_urls: count(*) FILTER (is_new_url) OVER so_far,
        first_ts_ms: min(ts_ms) OVER so_far,
        last_ts_ms: max(ts_ms) OVER so_far} AS after
    FROM marked WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)),
changed AS (
    SELECT *, lag(after) OVER (PARTITION BY user_id ORDER BY seq) AS before
    FROM summed QUALIFY before IS DISTINCT FROM after)
SELECT seq, IF(before IS NULL, '+I', '+U') AS op, user_id, after.* FROM changed
UNION ALL SELECT seq, '-U', user_id, before.* FROM changed WHERE before IS NOT NULL
"""


def custom_aggregate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-click changelog of each user's distinct URL count and min/max timestamps."""
    return replay(
        spark,
        data_dir,
        changelogs.aggregate_changes,
        CLICK_LOG,
        deliveries=2,
        group_by=["user_id"],
        aggregates=[
            "COUNT(DISTINCT url) AS distinct_urls",
            "MIN(ts_ms) AS first_ts_ms",
            "MAX(ts_ms) AS last_ts_ms",
        ],
    )


_URL_COUNTS = (
    f"SELECT user_id, COUNT(url) AS url_count FROM {jobs.VIEW_NAME} GROUP BY user_id"
)

_LAST_URLS = f"""
SELECT user_id, MAX_BY(url, STRUCT(ts_ms, seq)) AS last_url, MAX(ts_ms) AS last_ts_ms
FROM {jobs.VIEW_NAME} WHERE user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY user_id
"""

COUNTS_WITH_LAST_URL_SQL = f"""
WITH latest AS (
    SELECT user_id, url AS last_url, ts_ms AS last_ts_ms
    FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts_ms DESC, seq DESC) = 1)
SELECT * FROM ({USER_URL_COUNT_SQL}) LEFT JOIN latest USING (user_id)
"""


def _tell_and_join(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Run two changelog jobs over the clicks, then a join job that reads only their output."""
    counts_run = run.within("counts")
    last_urls_run = run.within("last-urls")
    for child_run, sql in ((counts_run, _URL_COUNTS), (last_urls_run, _LAST_URLS)):
        jobs.query_changes(spark, child_run, sql, ["user_id"])
    return changelogs.join_changelogs(
        spark,
        replace(run.within("joined"), source=f"{counts_run.output}/changelog"),
        f"{last_urls_run.output}/changelog",
        key="user_id string",
        left_values="url_count bigint",
        right_values="last_url string, last_ts_ms bigint",
    )


def changelog_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's URL count and last URL by joining the changelogs of two SQL queries."""
    return replay(spark, data_dir, _tell_and_join, CLICK_LOG, deliveries=2)


CHANGELOG_ACTIVITY_HISTOGRAM_SQL = f"""
SELECT url_count, count(*) AS user_count FROM ({USER_URL_COUNT_SQL}) GROUP BY url_count
"""


def changelog_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a histogram of users by URL count from the changelog."""
    return replay(spark, data_dir, jobs.activity_histogram, CLICK_LOG, deliveries=2)


BATCH_STREAM_PARITY_SQL = """
SELECT unnest(['batch', 'stream']) AS run_mode, *
FROM (
    SELECT url, count(*) AS views, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
    FROM click_log GROUP BY url)
"""


def batch_stream_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same per-URL summary in batch mode and as a stream of several micro-batches."""
    backfill_run = create_temp_run(spark, CLICK_LOG.path(data_dir), "summary")
    batch_summary = jobs.summarize(spark, backfill_run, mode="batch")
    stream_summary = replay(
        spark, data_dir, jobs.summarize, CLICK_LOG, deliveries=3, mode="stream"
    )
    return batch_summary.select(lit("batch").alias("run_mode"), "*").union(
        stream_summary.select(lit("stream"), "*")
    )
