"""Cross-batch state: running totals and buffered rows that are not yet due.

State is stored in tables under the job's checkpoint. Each batch reads the state as of the
previous batch, so retries produce the same rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit
from pyspark.sql.types import StructType

from clicktide.functions.times import HOUR_MS
from clicktide.operators.aggregates import sum_by, count_by
from clicktide.operators.sizing import near, bloom_filter_by_keys
from clicktide.operators.timeline import Timeline, total
from clicktide.operators.windows import WINDOW_START_COL
from clicktide.sinks.folders import BATCH_ID_COL, BatchFolder
from clicktide.sinks.tables import SNAPSHOTS_DIR, counter_table
from clicktide.streaming.ordered import MAX_WATERMARK_MS, OrderedBatch
from clicktide.streaming.runs import Batch, StreamRun

_BUFFER_STATE_NAME = "held"


def update_counts(batch: Batch, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update the row count of each key in ``df`` and return it ``before`` and ``after`` the batch."""
    batch_counts = count_by(df, keys, "rows")
    totals = counter_table(
        batch.spark, batch.run.state_path("counts"), batch_counts.schema, keys
    )
    totals.apply(batch_counts, batch.id)
    counts = totals.applied(batch.id).select(*keys, lit(0).alias("before"), "rows")
    if batch.id > 0:
        previous = bloom_filter_by_keys(totals.unmerged(batch.id), counts, keys).select(
            *keys, "rows", lit(0)
        )
        if WINDOW_START_COL in keys:
            previous = near(previous, counts, WINDOW_START_COL, HOUR_MS)
        counts = sum_by(counts.union(previous), keys).filter(col("rows") > 0)
    return counts.select(*keys, "before", (col("before") + col("rows")).alias("after"))


def running_totals(
    batch: OrderedBatch, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Add a per-key cumulative sum of each measure, including the current row.

    Totals from previous batches are unioned in as rows with a null ``seq``, which sort first.
    """
    df = batch.rows.withColumns(measures)
    batch_totals = sum_by(df.select(*keys, *measures), keys)
    totals = counter_table(
        batch.spark, batch.run.state_path("totals"), batch_totals.schema, keys
    )
    previous_totals = batch.narrow(totals.unmerged(before=batch.id), keys)
    batch.meanwhile(totals.apply, batch_totals)

    combined = df.unionByName(previous_totals, allowMissingColumns=True)
    timeline = Timeline.of(combined, keys, ["seq"], batch.cuts(keys))
    return timeline.scan(**{name: total(name) for name in measures}).rows.filter(
        isnotnull("seq")
    )


def _buffer_folder(
    spark: SparkSession, run: StreamRun, schema: StructType | str, name: str
) -> BatchFolder:
    return BatchFolder(spark, run.state_path(f"{name}/{SNAPSHOTS_DIR}"), schema)


def read_buffer(
    spark: SparkSession,
    run: StreamRun,
    schema: StructType | str,
    name: str = _BUFFER_STATE_NAME,
    before: int | None = None,
) -> DataFrame:
    """Read the job's latest buffer snapshot, or the last one before the given batch."""
    snapshots = _buffer_folder(spark, run, schema, name)
    return snapshots.read_batches(snapshots.batch_ids(before)[-1:]).drop(BATCH_ID_COL)


def write_buffer(batch: Batch, df: DataFrame, name: str = _BUFFER_STATE_NAME) -> None:
    """Buffer ``df`` for the next batch, replacing the previously buffered rows."""
    batch.meanwhile(_buffer_folder(batch.spark, batch.run, df.schema, name).append, df)


def merge_with_buffer(
    batch: Batch,
    df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    keep: Column,
    name: str = _BUFFER_STATE_NAME,
) -> DataFrame:
    """Combine new and buffered rows, and buffer those matching ``keep`` for the next batch."""
    buffered = read_buffer(batch.spark, batch.run, combine(df).schema, name, batch.id)
    combined = batch.cache(combine(df.unionByName(buffered, allowMissingColumns=True)))
    write_buffer(batch, combined.filter(keep), name)
    return combined


def emit_due_rows(
    batch: OrderedBatch,
    df: DataFrame,
    due_ms: Column,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows whose ``due_ms`` the watermark has reached, and buffer the rest.

    ``combine`` reduces the buffered and new rows to one per window or timer. Emitted rows
    are evicted from the state.
    """
    if batch.time_after == MAX_WATERMARK_MS:
        return read_buffer(batch.spark, batch.run, combine(df).schema, before=batch.id)
    is_due = coalesce(due_ms <= lit(batch.time_after), lit(False))
    return merge_with_buffer(batch, df, combine, keep=~is_due).filter(is_due)
