"""Streaming job execution: source, output and checkpoint locations, and triggers."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clicktide import storage
from clicktide.session import is_local, get_shuffle_partitions, unless_set
from clicktide.sinks.tables import MergeTable

RUN_MARKER = "_pair"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Streaming defaults, applied unless the user has set them.
_STREAM_SETTINGS = {
    # Reuse generated code across batches, regardless of codegen stage IDs.
    "spark.sql.codegen.useIdInClassName": "false",
    # Let AQE coalesce small cached results so they are written as fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep large state on disk, checkpoint only the changelog, and avoid a read on each write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Configuration for one run of a streaming job. Reusing the same paths resumes the job.

    Without an ``interval`` the job processes the available input and stops; with one, such
    as ``"30 seconds"``, it keeps running. ``end_of_input`` declares that no more input will
    ever arrive, which closes all windows and fires all timers. The output and checkpoint are
    paired: both must be new, or both from the same earlier run. With a ``max_file_age`` such
    as ``"7d"``, files that much older than the newest are no longer tracked or processed.
    """

    source: str
    output: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None
    end_of_input: bool = False
    max_file_age: str | None = None

    def __post_init__(self):
        if self.interval and self.end_of_input:
            raise ValueError("a job that keeps running has no end of input")

    @property
    def stream_checkpoint(self) -> str:
        """Spark-managed checkpoint directory, holding source offsets and the state store."""
        return f"{self.checkpoint}/stream"

    @property
    def carried(self) -> str:
        """Job-managed checkpoint directory, holding the state tables kept between batches."""
        return f"{self.checkpoint}/carried"

    def state_path(self, name: str) -> str:
        return f"{self.carried}/{name}"

    def within(self, name: str) -> "StreamRun":
        """Return a separate run in subdirectories of this run's output and checkpoint."""
        return replace(
            self, output=f"{self.output}/{name}", checkpoint=f"{self.checkpoint}/{name}"
        )


@dataclass
class Batch:
    """A micro-batch. A retry has the same ID and the same rows."""

    rows: DataFrame
    id: int
    run: StreamRun
    _at_end: ExitStack = field(default_factory=ExitStack, init=False)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame that feeds several outputs until the batch completes."""
        self._at_end.callback(df.persist().unpersist)
        return df

    def meanwhile(self, write: Callable[[DataFrame, int], None], df: DataFrame) -> None:
        """Run ``write(df, batch_id)`` in a background thread; if it fails, so does the batch."""
        pool = self._at_end.enter_context(ThreadPoolExecutor(max_workers=1))
        future = pool.submit(inheritable_thread_target(self.spark)(write), df, self.id)
        self._at_end.callback(future.result)

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        return self._at_end.__exit__(*exc_info)


def validate_checkpoint_matches_output(spark: SparkSession, run: StreamRun) -> None:
    """Write a shared marker to a new checkpoint and its output, and verify it on later runs.

    Sinks skip batch IDs they have already written, so pairing an output with a different
    checkpoint would silently drop rows.
    """
    checkpoint_marker_path = f"{run.checkpoint}/{RUN_MARKER}"
    output_marker_path = f"{run.output}/{RUN_MARKER}"
    marker = storage.read_json(spark, checkpoint_marker_path)
    if not storage.exists(spark, output_marker_path) and not storage.exists(
        spark, run.stream_checkpoint
    ):
        if marker is None:
            marker = {"id": uuid.uuid4().hex}
            storage.write_json(spark, checkpoint_marker_path, marker)
        storage.write_json(spark, output_marker_path, marker)
    elif marker is None or storage.read_json(spark, output_marker_path) != marker:
        raise ValueError(f"{run.output} and {run.checkpoint} do not belong together")


def start(spark: SparkSession, writer: DataStreamWriter, run: StreamRun) -> None:
    """Start a streaming query and block until it terminates."""
    writer = writer.option("checkpointLocation", run.stream_checkpoint)
    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    settings = dict(_STREAM_SETTINGS)
    if is_local(spark):
        # Spark's default would have one machine open and commit 200 state stores per batch.
        settings[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    with unless_set(spark, settings):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(stream_df: DataFrame, run: StreamRun) -> DataFrame:
    """Write a stream to Spark's exactly-once file sink and return the stored output."""
    spark = stream_df.sparkSession
    start(
        spark, stream_df.writeStream.format("parquet").option("path", run.output), run
    )
    return spark.read.schema(stream_df.schema).parquet(run.output)


def _run_batches(
    stream_df: DataFrame,
    run: StreamRun,
    mode: str,
    process_batch: Callable[[Batch], None],
) -> None:
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Batch(batch_df, batch_id, run) as batch:
            process_batch(batch)

    validate_checkpoint_matches_output(stream_df.sparkSession, run)
    start(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(mode).foreachBatch(handle_batch),
        run,
    )


def for_each_batch(
    stream_df: DataFrame, run: StreamRun, process_batch: Callable[[Batch], None]
) -> None:
    """Apply batch operators to each micro-batch of a stream that uses no state store."""
    shuffle_partitions = stream_df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY, None)

    def handle_batch(batch: Batch) -> None:
        # Spark pins the shuffle partition count on the first run, but only state stores need that.
        if shuffle_partitions:
            batch.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, shuffle_partitions)
        process_batch(batch)

    _run_batches(stream_df, run, "append", handle_batch)


def for_each_result(
    stream_df: DataFrame,
    run: StreamRun,
    mode: str,
    process_batch: Callable[[Batch], None],
) -> None:
    """Process each micro-batch emitted by Spark's stateful operators in the given output mode."""

    def handle_batch(batch: Batch) -> None:
        # A sort aggregate reports an output ordering on columns missing from its result, which
        # breaks caching. Coalescing clears that ordering without a shuffle.
        batch.rows = batch.rows.coalesce(get_shuffle_partitions(batch.spark))
        # The state store commits only if every row is consumed, even when a retry skips the write.
        batch.cache(batch.rows).count()
        process_batch(batch)

    _run_batches(stream_df, run, mode, handle_batch)


def finalize_table(
    table: MergeTable, run: StreamRun, *internal_columns: str
) -> DataFrame:
    """Return a job's table after a run, publishing it as plain files if the input has ended."""
    if run.end_of_input:
        return table.finish(*internal_columns)
    return table.read().drop(*internal_columns)


def merge_stream_into_table(
    stream_df: DataFrame,
    run: StreamRun,
    table: MergeTable,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate each micro-batch, merge the result into a table, and return the table.

    No state is held between batches, so late rows are always included.
    """
    for_each_batch(
        stream_df, run, lambda batch: table.apply(aggregate(batch.rows), batch.id)
    )
    return finalize_table(table, run)
