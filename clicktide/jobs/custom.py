"""Streaming jobs that run user-defined Python logic."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from clicktide.functions.times import div
from clicktide.operators.aggregates import sum_by, get_max_row_per_key
from clicktide.operators.event_time import WATERMARK, advances_watermark
from clicktide.operators.keyed_logic import (
    CURRENT_TIME_COL,
    KeyedLogic,
    KeyState,
    TwoInputLogic,
    flush_states,
    extract_results,
    run_keyed_logic,
)
from clicktide.operators.sizing import bloom_filter_by_keys
from clicktide.operators.skew import Salting, key_hash, lookup_join
from clicktide.operators.time_joins import as_of_join
from clicktide.operators.user_logic import (
    Accumulator,
    LifecycleMap,
    map_with_lifecycle,
    reduce_by_key,
)
from clicktide.sinks.folders import BatchFolder, to_struct_type
from clicktide.sinks.tables import upsert_table
from clicktide.sources.streams import click_stream, feed_streams, timed_click_stream
from clicktide.streaming.carry import running_totals
from clicktide.streaming.history import TieredHistory
from clicktide.streaming.keyed import accumulate_blocks, process_keyed, state_table
from clicktide.streaming.ordered import (
    MAX_WATERMARK_MS,
    OrderedBatch,
    for_each_ordered_batch,
)
from clicktide.streaming.reports import ReportTable
from clicktide.streaming.runs import (
    Batch,
    StreamRun,
    append_stream,
    finalize_table,
    for_each_batch,
)


def map_clicks(spark: SparkSession, run: StreamRun, logic: LifecycleMap) -> DataFrame:
    """Apply per-row logic with setup and teardown hooks, and append the results."""
    return append_stream(map_with_lifecycle(click_stream(spark, run), logic), run)


def reduce_clicks(
    spark: SparkSession,
    run: StreamRun,
    keys: Sequence[str],
    rule: Callable[[NamedTuple, NamedTuple], tuple],
    associative: bool = False,
) -> DataFrame:
    """Reduce timestamped clicks by key in arrival order and upsert the results.

    Each click starts with ``clicks`` set to 1 so that ``rule`` can compute counts. Set
    ``associative`` for an associative rule to reduce hot keys in parallel.
    """
    stream = timed_click_stream(spark, run).withColumn("clicks", lit(1).cast("bigint"))
    table = upsert_table(spark, run.output, stream.schema, keys)

    def process_batch(batch: OrderedBatch) -> None:
        state_df = table.read(
            batch.id, lambda df: bloom_filter_by_keys(df, batch.rows, keys)
        )
        split_points = batch.cuts(keys) if associative else None
        table.apply(
            reduce_by_key(
                batch.rows, keys, "seq", rule, state_df, associative, split_points
            ),
            batch.id,
        )

    for_each_ordered_batch(stream, run, process_batch)
    return finalize_table(table, run)


def process_clicks(
    spark: SparkSession,
    run: StreamRun,
    keys: Sequence[str],
    logic: KeyedLogic,
    where: str = "true",
) -> DataFrame:
    """Apply keyed stateful logic to the clicks matching ``where`` and append the results."""
    output = BatchFolder(spark, run.output, logic.schema)

    def process_batch(batch: OrderedBatch) -> None:
        output.append(process_keyed(batch, batch.rows, keys, logic), batch.id)

    for_each_ordered_batch(click_stream(spark, run).filter(where), run, process_batch)
    return output.read()


def process_with_timers(
    spark: SparkSession,
    run: StreamRun,
    keys: Sequence[str],
    logic: KeyedLogic,
    additive: Sequence[str] = (),
) -> DataFrame:
    """Run stateful logic with event-time timers and append each result with its triggering click.

    The logic's first column must be ``now_ms``: ``state.now_ms`` in a timer, otherwise ``None``.
    It is replaced by ``fired_seq``, the click that advanced the watermark to that time, or null
    at end of input. If the logic can run on any subset of a key's rows and the partial results
    can be summed, list the ``additive`` columns: each batch's hot keys are then salted across tasks.
    """
    if logic.columns[0] != CURRENT_TIME_COL:
        raise ValueError(
            f"the first column of logic with timers must be {CURRENT_TIME_COL}"
        )
    output = BatchFolder(
        spark, run.output, to_struct_type(f"{logic.schema}, fired_seq bigint")[1:]
    )

    def process_batch(batch: OrderedBatch) -> None:
        clicks_df = batch.cache(batch.watermarked())
        salting = (
            Salting.measure(keys, clicks_df, None)
            if additive
            else Salting(tuple(keys), {})
        )
        salted_df = clicks_df.withColumns(
            {
                CURRENT_TIME_COL: greatest("ts_ms", WATERMARK),
                "share": salting.share("seq"),
            }
        )
        results_df = process_keyed(batch, salted_df, [*keys, "share"], logic)
        if batch.size:
            triggers_df = (
                clicks_df.filter(advances_watermark())
                .select("ts_ms", "seq")
                .toDF(CURRENT_TIME_COL, "fired_seq")
            )
            fired_df = as_of_join(
                results_df, triggers_df, [], CURRENT_TIME_COL, "fired_seq", forward=True
            )
        else:
            fired_df = results_df.withColumn("fired_seq", lit(None))
        if additive:
            group_cols = [name for name in output.schema.names if name not in additive]
            fired_df = sum_by(fired_df.drop(CURRENT_TIME_COL), group_cols)
        output.append(fired_df, batch.id)

    for_each_ordered_batch(
        timed_click_stream(spark, run), run, process_batch, waits_for_time=True
    )
    return output.read()


def accumulate_click_blocks(
    spark: SparkSession, run: StreamRun, logic: Accumulator, block_clicks: int = 5
) -> DataFrame:
    """Emit and reset each user's accumulator after every ``block_clicks`` timestamped clicks."""
    schema = f"user_id string, block_no bigint, last_seq bigint, {logic.schema}"
    output = BatchFolder(spark, run.output, schema)

    def process_batch(batch: OrderedBatch) -> None:
        output.append(
            accumulate_blocks(batch, ["user_id"], block_clicks, logic), batch.id
        )

    for_each_ordered_batch(timed_click_stream(spark, run), run, process_batch)
    return output.read()


def process_feeds(
    spark: SparkSession,
    run: StreamRun,
    replies: str,
    logic: TwoInputLogic,
    result_id: Sequence[str],
) -> DataFrame:
    """Run logic over two feeds in event-time order per ``join_key`` and maintain a result table.

    Ties are ordered requests first, then by ``seq``; null timestamps sort first. ``result_id``
    uniquely identifies a result. A late row can invalidate later results, so its key's results
    are recomputed from its timestamp onward, and any that are no longer emitted are retracted.
    Logic that declares ``overwrites`` is replayed from the last matching row before that
    timestamp; other logic is replayed from the key's first row.
    """
    if logic.on_end:
        raise ValueError(
            "logic with on_end needs its state carried; use process_feed_arrivals"
        )
    order_cols = ["at_ms", "turn", "seq"]
    stream = feed_streams(spark, run, replies).withColumns(
        {
            "key_no": key_hash(["join_key"]),
            "at_ms": coalesce("ts_ms", lit(-MAX_WATERMARK_MS)),
            "turn": (col("side") != "left").cast("int"),
        }
    )
    lineage_logic = _with_lineage(logic.on_either())
    report = ReportTable(
        spark, run, lineage_logic.schema, ["key_no", "at_ms", *result_id]
    )

    def process_batch(batch: Batch) -> None:
        history = TieredHistory(batch, "feeds", stream.schema, "at_ms")
        new_df = batch.cache(batch.rows)
        history.add(new_df)
        replay_starts_df = batch.cache(
            new_df.groupBy("key_no").agg(F.min("at_ms").alias("from_ms"))
        )

        def join_replay_starts(df: DataFrame) -> DataFrame:
            return lookup_join(
                bloom_filter_by_keys(df, replay_starts_df, ["key_no"]),
                replay_starts_df,
                ["key_no"],
                "inner",
            )

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            return join_replay_starts(df).filter("at_ms >= from_ms").select(*df.columns)

        input_df = new_df.withColumn("from_ms", col("at_ms"))
        if batch.id > 0:
            replay_df = join_replay_starts(history.earlier())
            if logic.overwrites:
                overwrites_df = replay_df.filter(
                    f"at_ms < from_ms AND ({logic.overwrites})"
                )
                last_overwrite_df = get_max_row_per_key(
                    overwrites_df, ["join_key"], order_cols
                )
                replay_df = replay_df.filter("at_ms >= from_ms").union(
                    last_overwrite_df
                )
            input_df = batch.cache(input_df.unionByName(replay_df))
        processed_df = run_keyed_logic(
            input_df, ["join_key"], order_cols, lineage_logic
        )
        report.revise(
            extract_results(processed_df, lineage_logic), batch.id, filter_affected_rows
        )

    for_each_batch(stream, run, process_batch)
    return report.read("key_no", "at_ms")


def _with_lineage(logic: KeyedLogic) -> KeyedLogic:
    """Tag results with their input row's key and time, suppressing output while rebuilding state."""

    def on_row(row: NamedTuple, state: KeyState) -> Iterator[tuple]:
        for result in logic.on_row(row, state) or ():
            if row.at_ms >= row.from_ms:
                yield (*result, row.key_no, row.at_ms)

    return replace(
        logic, on_row=on_row, schema=f"{logic.schema}, key_no bigint, at_ms bigint"
    )


def process_feed_arrivals(
    spark: SparkSession,
    run: StreamRun,
    replies: str,
    logic: TwoInputLogic,
    block_turns: int | None = None,
) -> DataFrame:
    """Run logic over two feeds, processing each row once on arrival, and append the results.

    Each feed arrives in its own ``seq`` order, and the state of a ``join_key``, such as a list
    per side, persists across batches. If the logic only pairs a key's n-th request with its
    n-th reply, set ``block_turns``: each block of that many pairs then has separate state,
    which bounds the lists and spreads a hot key across tasks.
    """
    output = BatchFolder(spark, run.output, logic.schema)
    # The two feeds have no common ordering on which to split a hot key.
    keyed_logic = replace(logic.on_either(), overwrites=None)
    keys = ["join_key", "block"]

    def process_batch(batch: OrderedBatch) -> None:
        input_df = batch.rows.withColumn("block", lit(0).cast("bigint"))
        if batch.time_after == MAX_WATERMARK_MS:
            state_df = state_table(batch, input_df, keys).read()
            output.append(
                flush_states(state_df, keys, logic.on_end, logic.schema), batch.id
            )
            return
        if block_turns:
            numbered_df = running_totals(batch, ["join_key", "side"], turn=lit(1))
            input_df = batch.cache(
                numbered_df.withColumn("block", div(col("turn") - 1, block_turns))
            )
        output.append(process_keyed(batch, input_df, keys, keyed_logic), batch.id)

    stream = feed_streams(spark, run, replies)
    for_each_ordered_batch(
        stream, run, process_batch, waits_for_time=logic.on_end is not None
    )
    return output.read()
