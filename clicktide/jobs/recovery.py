"""Stopping and resuming: saved points, a drill for failures, and what a restart can spare."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs.running import running_counts
from clicktide.operators.aggregates import count_by
from clicktide.session import clone_session
from clicktide.sinks.retention import find_superseded_paths
from clicktide.sinks.tables import MergeTable, counter_table
from clicktide.sources.literals import create_dataframe
from clicktide.sources.streams import click_stream
from clicktide.streaming import saved_points
from clicktide.streaming.runs import StreamRun, merge_stream_into_table


class DrillFailure(RuntimeError):
    """The failure that a drill causes on purpose."""


def failure_drill(
    spark: SparkSession, run: StreamRun, fail_in_batch: int = 1
) -> DataFrame:
    """Keep running views per URL, crash at the worst moment, and start again.

    The worst moment is after a batch's output and state are stored but before Spark records
    the batch as done. The restart runs that batch again and must store nothing twice.
    """

    def crash(batch_id: int) -> None:
        if batch_id == fail_in_batch:
            raise DrillFailure(f"planned failure after writing batch {batch_id}")

    try:
        return running_counts(spark, run, "url", "views_so_far", after_write=crash)
    except StreamingQueryException as failure:
        if DrillFailure.__name__ not in str(failure):
            raise
    return running_counts(spark, run, "url", "views_so_far")


def save_point(spark: SparkSession, run: StreamRun, saved_point: str) -> None:
    """Write a stopped job's input position, state and maintained tables to a new folder."""
    saved_points.save(spark, run, saved_point)


def restart(
    spark: SparkSession,
    run: StreamRun,
    job: Callable[[SparkSession, StreamRun], DataFrame],
    saved_point: str,
    partitions: int | None = None,
) -> DataFrame:
    """Run a job in new places from its saved point, optionally with another number of partitions.

    The run works on its own copy of the state and reads only the files that the saved point
    does not cover, so one saved point can start any number of runs.
    """
    if partitions:
        spark = clone_session(spark, {"spark.sql.shuffle.partitions": str(partitions)})
    saved_points.restore(spark, saved_point, run, partitions)
    return job(spark, run)


def _get_user_counts_table(spark: SparkSession, run: StreamRun) -> MergeTable:
    return counter_table(
        spark, run.output, "user_id string, clicks bigint", ["user_id"]
    )


def count_clicks(spark: SparkSession, run: StreamRun, where: str = "true") -> DataFrame:
    """Keep a table of how many clicks that qualify each user has had."""
    users = click_stream(spark, run).filter(where).select("user_id")
    table = _get_user_counts_table(spark, run)
    return merge_stream_into_table(
        users, run, table, lambda rows: count_by(rows, ["user_id"], "clicks")
    )


def saved_counts(spark: SparkSession, saved_point: str) -> DataFrame:
    """The clicks per user that a saved point of ``count_clicks`` holds."""
    return _get_user_counts_table(
        spark, saved_points.savepoint_as_run(saved_point)
    ).read()


def expirable_folders(spark: SparkSession, folder: str) -> DataFrame:
    """List the old state under a job's output or checkpoint that may be deleted."""
    return create_dataframe(
        spark, [(path,) for path in find_superseded_paths(spark, folder)], "path string"
    )
