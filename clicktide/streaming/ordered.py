"""Micro-batches for jobs whose result depends on arrival order.

These jobs produce the same output regardless of batch boundaries, provided that ``seq``
increases from one batch to the next. This is validated at runtime.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clicktide import storage
from clicktide.operators.event_time import with_lateness, with_watermark
from clicktide.operators.sizing import estimate_size_bytes, bloom_filter_by_keys
from clicktide.operators.timeline import SplitPoint, find_split_points
from clicktide.session import BROADCAST_BYTES_KEY, get_setting
from clicktide.sinks.folders import empty_dataframe
from clicktide.streaming.runs import Batch, StreamRun, for_each_batch

# Greater than any real timestamp, but small enough to add a delay without overflow.
MAX_WATERMARK_MS = 1 << 62


@dataclass
class OrderedBatch(Batch):
    """A batch with its row count and the maximum event time before and after it."""

    size: int
    time_before: int | None
    time_after: int | None

    def watermarked(self) -> DataFrame:
        """Add each row's watermark: the maximum ``ts_ms`` that arrived before it in any batch."""
        return with_watermark(self.rows, self.time_before, self.size)

    def marked_late(self, window_ms: int, delay_ms: int) -> DataFrame:
        """Add each row's window end and a flag for whether it is ``late`` for that window."""
        return with_lateness(
            self.rows, window_ms, delay_ms, self.time_before, self.size, self.cache
        )

    def cuts(self, keys: Sequence[str]) -> list[SplitPoint]:
        """Return the ``seq`` split points for the batch's hot keys."""
        return find_split_points(self.rows, keys, ["seq"], self.size)

    def narrow(self, state: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Bloom-filter large state by the batch's keys to reduce the shuffle size."""
        is_large = estimate_size_bytes(state) > get_setting(
            self.spark, BROADCAST_BYTES_KEY
        )
        return bloom_filter_by_keys(state, self.rows, keys) if is_large else state


@dataclass(frozen=True)
class _Progress:
    """The last ``seq`` per ``side`` and the stream's maximum event time at the end of a batch."""

    last_seqs: dict[str, int] = field(default_factory=dict)
    time_ms: int | None = None

    @property
    def ended(self) -> bool:
        return self.time_ms == MAX_WATERMARK_MS


def _read_progress(
    spark: SparkSession, run: StreamRun, batch_id: int
) -> _Progress | None:
    metadata = storage.read_json(spark, f"{run.state_path('progress')}/{batch_id}")
    return None if metadata is None else _Progress(**metadata)


def _write_progress(
    spark: SparkSession, run: StreamRun, batch_id: int, progress: _Progress
) -> None:
    storage.write_json(
        spark, f"{run.state_path('progress')}/{batch_id}", asdict(progress)
    )


def _list_progress_batch_ids(spark: SparkSession, run: StreamRun) -> list[int]:
    names = storage.children(spark, run.state_path("progress"))
    return sorted(int(name) for name in names if name.isdigit())


def copy_progress(
    spark: SparkSession, source_run: StreamRun, target_run: StreamRun
) -> None:
    """Copy the progress metadata another run needs to retry the last batch or resume after it."""
    for batch_id in _list_progress_batch_ids(spark, source_run)[-2:]:
        if _read_progress(spark, target_run, batch_id) is None:
            _write_progress(
                spark, target_run, batch_id, _read_progress(spark, source_run, batch_id)
            )


def _max_or_none(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)


def _track_batch_progress(batch: Batch, check_order: bool) -> OrderedBatch:
    spark, run = batch.spark, batch.run
    previous = _read_progress(spark, run, batch.id - 1) or _Progress()
    saved_progress = _read_progress(spark, run, batch.id)
    if saved_progress and saved_progress.ended:
        raise ValueError("more input arrived after the end of input was declared")

    max_time_expr = F.max("ts_ms") if "ts_ms" in batch.rows.columns else lit(None)
    seq = col("seq") if check_order else lit(None)
    agg_exprs = count("*"), F.min(seq), F.max(seq), max_time_expr
    if "side" in batch.rows.columns:
        side_stats = batch.rows.groupBy("side").agg(*agg_exprs).collect()
    else:
        side_stats = batch.rows.agg(lit(""), *agg_exprs).collect()

    batch_size = 0
    last_seqs = dict(previous.last_seqs)
    time_ms = previous.time_ms
    for side, row_count, first_seq, last_seq, max_time_ms in side_stats:
        batch_size = batch_size + row_count
        time_ms = _max_or_none(time_ms, max_time_ms)
        if first_seq is None:
            continue
        if side in last_seqs and first_seq <= last_seqs[side]:
            raise ValueError(
                f"input is out of order: seq {first_seq} came after {last_seqs[side]}"
            )
        last_seqs[side] = last_seq

    current = _Progress(last_seqs, time_ms)
    if saved_progress is None:
        _write_progress(spark, run, batch.id, current)
    return OrderedBatch(
        batch.rows, batch.id, run, batch_size, previous.time_ms, current.time_ms
    )


def _make_final_batch(stream: DataFrame, run: StreamRun) -> OrderedBatch:
    spark = stream.sparkSession
    batch_id = max(_list_progress_batch_ids(spark, run), default=-1)
    if batch_id < 0 or not _read_progress(spark, run, batch_id).ended:
        batch_id += 1
        _write_progress(spark, run, batch_id, _Progress(time_ms=MAX_WATERMARK_MS))
    previous = _read_progress(spark, run, batch_id - 1) or _Progress()
    return OrderedBatch(
        empty_dataframe(spark, stream.schema),
        batch_id,
        run,
        0,
        previous.time_ms,
        MAX_WATERMARK_MS,
    )


def for_each_ordered_batch(
    stream: DataFrame,
    run: StreamRun,
    process_batch: Callable[[OrderedBatch], None],
    waits_for_time: bool = False,
    check_order: bool = True,
) -> None:
    """Process a stream in micro-batches ordered by its unique ``seq`` column.

    Set ``waits_for_time`` if the job buffers rows until they are due. At the end of input it then
    receives a final empty batch with the maximum watermark. If there is a ``side`` column, order
    is validated separately per side. Jobs that only track event time across batches can disable
    ``check_order``, in which case ``seq`` is not required.
    """

    def handle_batch(batch: Batch) -> None:
        with _track_batch_progress(batch, check_order) as ordered_batch:
            process_batch(ordered_batch)

    for_each_batch(stream, run, handle_batch)
    if waits_for_time and run.end_of_input:
        with _make_final_batch(stream, run) as final_batch:
            process_batch(final_batch)
