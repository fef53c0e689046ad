"""Savepoints: everything needed to resume a stopped job, independent of its original paths.

A savepoint contains the source offsets, the job's state (including open windows and event-time
progress), and the tables it maintains. Append-only output is not copied; a run restored from
the savepoint appends only subsequent rows.
"""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from clicktide import storage
from clicktide.sinks.folders import BATCH_ID_COL, batch_ids
from clicktide.sinks.retention import find_superseded_paths
from clicktide.sinks.tables import CHANGES_DIR, SNAPSHOTS_DIR
from clicktide.streaming.ordered import copy_progress
from clicktide.streaming.runs import (
    RUN_MARKER,
    StreamRun,
    validate_checkpoint_matches_output,
)


def savepoint_as_run(savepoint_path: str) -> StreamRun:
    """Wrap a savepoint's paths in a StreamRun so its state can be read like a run's."""
    return StreamRun("", f"{savepoint_path}/output", f"{savepoint_path}/checkpoint")


def save(spark: SparkSession, run: StreamRun, savepoint_path: str) -> None:
    uses_state_store = storage.exists(spark, f"{run.stream_checkpoint}/state")
    if uses_state_store or not storage.exists(spark, f"{run.checkpoint}/{RUN_MARKER}"):
        raise ValueError(
            "a saved point needs a job that has run and keeps its state in tables; "
            "Spark's state store and file sink cannot be moved or repartitioned"
        )
    with storage.publishing(spark, savepoint_path) as staging_dir:
        _copy_run_state(spark, run, savepoint_as_run(staging_dir), partitions=None)


def restore(
    spark: SparkSession, savepoint_path: str, run: StreamRun, partitions: int | None
) -> None:
    """Copy a savepoint's state into a new run. Do nothing if the run has already started."""
    if not storage.exists(spark, run.stream_checkpoint):
        validate_checkpoint_matches_output(spark, run)
        _copy_run_state(spark, savepoint_as_run(savepoint_path), run, partitions)


def _copy_run_state(
    spark: SparkSession,
    source_run: StreamRun,
    target_run: StreamRun,
    partitions: int | None,
) -> None:
    """Copy state between runs. Offsets are copied last so an interrupted copy can be resumed."""
    state_dirs, output_dirs = (
        list(_batch_folders(spark, root))
        for root in (source_run.carried, source_run.output)
    )
    table_dirs = [
        folder
        for folder in output_dirs
        if folder.endswith((CHANGES_DIR, SNAPSHOTS_DIR))
    ]
    for source, target, folders in (
        (source_run.carried, target_run.carried, state_dirs),
        (source_run.output, target_run.output, table_dirs),
    ):
        superseded_paths = set(find_superseded_paths(spark, source))
        for folder in folders:
            live_ids = [
                n
                for n in batch_ids(spark, folder)
                if _batch_path(folder, n) not in superseded_paths
            ]
            _copy_batches(
                spark,
                folder,
                live_ids,
                target + folder.removeprefix(source),
                partitions,
            )
    copy_progress(spark, source_run, target_run)
    with storage.publishing(spark, target_run.stream_checkpoint) as staging_dir:
        storage.copy_metadata_folder(spark, source_run.stream_checkpoint, staging_dir)


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/{BATCH_ID_COL}={batch_id}"


def _batch_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    if batch_ids(spark, folder):
        yield folder
        return
    for name in storage.children(spark, folder):
        if not name.startswith(storage.STAGING_PREFIX) and not storage.is_file(
            spark, f"{folder}/{name}"
        ):
            yield from _batch_folders(spark, f"{folder}/{name}")


def _copy_batches(
    spark: SparkSession,
    source: str,
    ids_to_copy: list[int],
    target: str,
    partitions: int | None,
) -> None:
    if not ids_to_copy or storage.exists(spark, target):
        return
    non_empty_paths = [
        _batch_path(source, n)
        for n in ids_to_copy
        if storage.size_in_bytes(spark, _batch_path(source, n))
    ]
    with storage.publishing(spark, target) as staging_dir:
        if non_empty_paths:
            df = spark.read.option("basePath", source).parquet(*non_empty_paths)
            output_df = df.repartition(partitions) if partitions else df
            output_df.write.partitionBy(BATCH_ID_COL).parquet(staging_dir)
        for batch_id in ids_to_copy:
            storage.make_folder(spark, _batch_path(staging_dir, batch_id))
