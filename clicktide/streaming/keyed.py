"""User-defined keyed stream processing, with state persisted across batches."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clicktide.functions.times import div
from clicktide.operators.keyed_logic import (
    NEXT_TIMER_COL,
    SAVED_STATE_COL,
    KeyedLogic,
    KeyState,
    extract_states,
    extract_results,
    run_keyed_logic,
)
from clicktide.operators.python_rows import to_ddl_fields
from clicktide.operators.sizing import bloom_filter_by_keys
from clicktide.operators.user_logic import Accumulator
from clicktide.sinks.tables import MergeTable, upsert_table
from clicktide.streaming.carry import running_totals
from clicktide.streaming.ordered import OrderedBatch


def state_table(batch: OrderedBatch, df: DataFrame, keys: Sequence[str]) -> MergeTable:
    """Return the per-key state table, taking the key column types from ``df``."""
    schema = ", ".join(
        [
            *to_ddl_fields(df, keys),
            f"{SAVED_STATE_COL} binary",
            f"{NEXT_TIMER_COL} bigint",
        ]
    )
    path = batch.run.state_path("keyed")
    return upsert_table(
        batch.spark, path, schema, keys, keep=f"{SAVED_STATE_COL} IS NOT NULL"
    )


def process_keyed(
    batch: OrderedBatch, df: DataFrame, keys: Sequence[str], logic: KeyedLogic
) -> DataFrame:
    """Apply ``logic`` to a batch's rows in ``seq`` order and return its output.

    Apart from a few false positives, only keys with input or a due timer are loaded and saved.
    """
    states = state_table(batch, df, keys)
    active_keys = df.select(*keys)
    if logic.on_timer and batch.time_before is not None:
        is_due = col(NEXT_TIMER_COL).between(batch.time_before + 1, batch.time_after)
        active_keys = active_keys.union(
            states.unmerged(before=batch.id).filter(is_due).select(*keys)
        )
    active_states = states.read(
        batch.id, lambda stored: bloom_filter_by_keys(stored, active_keys, keys)
    )
    split_points = batch.cuts(keys) if logic.overwrites else []
    output = batch.cache(
        run_keyed_logic(
            df, keys, ["seq"], logic, active_states, batch.time_after, split_points
        )
    )
    batch.meanwhile(states.apply, extract_states(output, keys))
    return extract_results(output, logic)


def accumulate_blocks(
    batch: OrderedBatch, keys: Sequence[str], block_size: int, logic: Accumulator
) -> DataFrame:
    """Emit and reset each key's accumulator after every ``block_size`` rows.

    Returns the keys, ``block_no``, ``last_seq`` and the accumulator's result. Rows are numbered
    in Spark first, so the blocks of a hot key run in parallel and need no ``merge``.
    """

    def on_row(row: NamedTuple, state: KeyState) -> Iterator[tuple]:
        state.value = logic.add(
            logic.create() if state.value is None else state.value, row
        )
        if row.row_no % block_size == 0:
            yield (*state.key, row.seq, *logic.result(state.value))
            state.clear()

    numbered = running_totals(batch, keys, row_no=lit(1))
    blocks = numbered.withColumn("block_no", div(col("row_no") - 1, block_size) + 1)
    block_keys = [*keys, "block_no"]
    schema = ", ".join(
        [*to_ddl_fields(blocks, block_keys), "last_seq bigint", logic.schema]
    )
    return process_keyed(
        batch, batch.cache(blocks), block_keys, KeyedLogic(on_row, schema)
    )
