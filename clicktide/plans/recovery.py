"""Queries that exercise failure recovery, savepoint restarts and rescaling."""

from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clicktide import storage
from clicktide.jobs import recovery as jobs
from clicktide.jobs.windows import count_in_windows
from clicktide.operators.aggregates import sum_by
from clicktide.operators.windows import WINDOW_START_COL
from clicktide.plans import sql_parts as sql
from clicktide.session import get_shuffle_partitions
from clicktide.sources.replay import inbox, replay, create_temp_run
from clicktide.sources.tables import CLICK_LOG
from clicktide.streaming.carry import read_buffer
from clicktide.streaming.saved_points import savepoint_as_run

# 2025-03-06 00:00 UTC: the counting job stops at the first click at or after this time.
_SAVEPOINT_AT_MS = 1_741_219_200_000
# 2025-03-06 19:01 UTC, one minute into a window: the equivalent stop time for the rescaled jobs.
_RESCALE_AT_MS = 1_741_287_660_000

RESUME_AFTER_FAILURE_SQL = """
SELECT seq, url, row_number() OVER (PARTITION BY url ORDER BY seq) AS views_so_far FROM click_log
"""


def resume_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running views per URL, recovering from a failure in the second of three batches."""
    return replay(
        spark, data_dir, jobs.failure_drill, CLICK_LOG, deliveries=3, fail_in_batch=1
    )


RESTART_FROM_SAVED_POINT_SQL = f"""
WITH boundary AS (SELECT min(seq) AS seq FROM click_log WHERE ts_ms >= {_SAVEPOINT_AT_MS})
SELECT user_id,
    count(*) FILTER (coalesce(seq < (SELECT seq FROM boundary), true)) AS clicks_at_save,
    count(*) AS clicks_final
FROM click_log GROUP BY user_id
"""


def _find_savepoint_boundary(
    spark: SparkSession, data_dir: str, cutoff_ms: int
) -> list[int]:
    clicks_since_cutoff = CLICK_LOG.read(spark, data_dir).filter(
        col("ts_ms") >= cutoff_ms
    )
    return [
        seq for seq in clicks_since_cutoff.agg(F.min("seq")).first() if seq is not None
    ]


def restart_from_saved_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's click count at a savepoint and after a new run restored from it."""
    boundaries = _find_savepoint_boundary(spark, data_dir, _SAVEPOINT_AT_MS)
    savepoint_path = f"{storage.create_temp_folder(spark, 'saved')}/point"

    with inbox(spark, data_dir, CLICK_LOG, boundaries) as clicks:
        clicks.deliver(0)
        initial_run = create_temp_run(spark, clicks.source, "first")
        jobs.count_clicks(spark, initial_run)
        jobs.save_point(spark, initial_run, savepoint_path)
        clicks.deliver(1)
        restored_run = replace(
            create_temp_run(spark, clicks.source, "second"), end_of_input=True
        )
        final_counts = jobs.restart(
            spark, restored_run, jobs.count_clicks, savepoint_path
        )

    saved_counts = jobs.saved_counts(spark, savepoint_path).select(
        "user_id", "clicks", lit(0)
    )
    counts = saved_counts.union(final_counts.select("user_id", lit(0), "clicks"))
    return sum_by(counts.toDF("user_id", "clicks_at_save", "clicks_final"), ["user_id"])


RESCALE_FROM_SAVED_POINT_SQL = f"""
WITH boundary AS (SELECT min(seq) AS seq FROM click_log WHERE ts_ms >= {_RESCALE_AT_MS}),
counted AS (
    SELECT 'total' AS job_name, user_id, NULL AS window_start_ms, seq FROM {sql.TIMED_CLICKS}
    UNION ALL
    SELECT 'window', user_id, window_start_ms, seq
    FROM {sql.windowed_arrivals(600_000)} WHERE NOT late)
SELECT unnest(['fewer', 'more']) AS restart_name, *
FROM (
    SELECT job_name, user_id, window_start_ms,
        count(*) FILTER (coalesce(seq < (SELECT seq FROM boundary), true)) AS clicks_at_save,
        count(*) AS clicks_final
    FROM counted GROUP BY job_name, user_id, window_start_ms)
"""


def rescale_from_saved_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyed and windowed counts at a savepoint and after scaling partitions down and up."""
    count_jobs = {
        "total": partial(jobs.count_clicks, where="ts_ms IS NOT NULL"),
        "window": count_in_windows,
    }
    partitions = {"fewer": max(get_shuffle_partitions(spark) // 2, 1)}
    partitions["more"] = get_shuffle_partitions(spark) + partitions["fewer"]
    boundaries = _find_savepoint_boundary(spark, data_dir, _RESCALE_AT_MS)
    savepoint_dir = storage.create_temp_folder(spark, "saved")
    saved_counts = {}
    count_dfs = []

    with inbox(spark, data_dir, CLICK_LOG, boundaries) as clicks:
        clicks.deliver(0)
        for name, job in count_jobs.items():
            initial_run = create_temp_run(spark, clicks.source, name)
            saved_counts[name] = job(spark, initial_run)
            jobs.save_point(spark, initial_run, f"{savepoint_dir}/{name}")
        closed_windows = saved_counts["window"]
        saved_counts["window"] = closed_windows.union(
            read_buffer(
                spark,
                savepoint_as_run(f"{savepoint_dir}/window"),
                closed_windows.schema,
            )
        )

        clicks.deliver(1)
        for (name, job), (restart_name, num_partitions) in product(
            count_jobs.items(), partitions.items()
        ):
            run = replace(
                create_temp_run(spark, clicks.source, name), end_of_input=True
            )
            final_counts, window_start = jobs.restart(
                spark, run, job, f"{savepoint_dir}/{name}", num_partitions
            ), lit(None)
            if name == "window":
                # A restart appends only the windows that were not already emitted.
                final_counts, window_start = closed_windows.union(final_counts), col(
                    WINDOW_START_COL
                )
            key_exprs = lit(restart_name), lit(name), "user_id", window_start
            count_dfs.append(saved_counts[name].select(*key_exprs, "clicks", lit(0)))
            count_dfs.append(final_counts.select(*key_exprs, lit(0), "clicks"))

    keys = ["restart_name", "job_name", "user_id", WINDOW_START_COL]
    counts = reduce(DataFrame.union, count_dfs).toDF(
        *keys, "clicks_at_save", "clicks_final"
    )
    return sum_by(counts, keys)
