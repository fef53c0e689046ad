"""Operators that apply user-defined Python functions per row, per key and per window.

Spark handles partitioning, shuffling and sorting. User functions receive named tuples and
return tuples in the order of the declared schema. Prefer a column expression where one exists.
"""

import pickle
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicktide.operators.aggregates import count_by
from clicktide.operators.python_rows import (
    to_ddl_fields,
    make_tuple_getter,
    transform_groups,
    transform_rows,
)
from clicktide.operators.timeline import CHUNK_COL, SplitPoint, Timeline
from clicktide.operators.windows import END, WINDOW_START_COL, assign_tumbling_windows

ACCUMULATOR_COL = "packed_accumulator"

_MAX_OPEN_ACCUMULATORS = 100_000


def map_rows(
    df: DataFrame,
    mapper: Callable[[NamedTuple], tuple],
    schema: str,
    keep: Callable[[tuple], bool] | None = None,
) -> DataFrame:
    """Map each row to one result, optionally filtering results with ``keep`` in the same pass."""

    def map_partition(rows: Iterator[NamedTuple]) -> Iterator[tuple]:
        results = map(mapper, rows)
        return results if keep is None else filter(keep, results)

    return transform_rows(df, map_partition, schema)


def flat_map_rows(
    df: DataFrame, mapper: Callable[[NamedTuple], Iterable[tuple]], schema: str
) -> DataFrame:
    """Map each row to zero or more results."""
    return transform_rows(
        df, lambda rows: (result for row in rows for result in mapper(row)), schema
    )


@dataclass(frozen=True)
class LifecycleMap:
    """Per-row logic that needs a resource, such as a connection or a loaded model."""

    set_up: Callable[[], Any]
    map: Callable[[Any, NamedTuple], tuple]
    tear_down: Callable[[Any], None]
    schema: str


def map_with_lifecycle(df: DataFrame, logic: LifecycleMap) -> DataFrame:
    """Map rows with per-partition setup and teardown. Teardown also runs if mapping fails."""

    def map_partition(rows: Iterator[NamedTuple]) -> Iterator[tuple]:
        resource = logic.set_up()
        try:
            for row in rows:
                yield logic.map(resource, row)
        finally:
            logic.tear_down(resource)

    return transform_rows(df, map_partition, logic.schema)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    reducer: Callable[[NamedTuple, NamedTuple], tuple],
    state_df: DataFrame | None = None,
    associative: bool = False,
    split_points: Sequence[SplitPoint] | None = None,
) -> DataFrame:
    """Reduce each key's rows in order with ``reducer(acc, row)``, which must keep the schema.

    ``state_df`` holds the results of previous reductions. A key's rows stream through one task
    unless the reducer is declared ``associative``. In that case hot keys are reduced in chunks,
    using ``split_points`` if given, and the per-chunk results are then reduced in order.
    """
    columns, num_columns = df.columns, len(df.columns)
    schema = ", ".join([*to_ddl_fields(df, columns), f"{CHUNK_COL} int"])
    row_type = namedtuple("Row", columns)

    def reduce_group(_: tuple, rows: Iterator[NamedTuple]) -> Iterator[tuple]:
        first_row = next(rows)
        acc = row_type._make(first_row[:num_columns])
        for row in rows:
            acc = row_type._make(reducer(acc, row_type._make(row[:num_columns])))
        yield (*acc, first_row[-1])

    input_df = df.withColumn("_place", col(order))
    if state_df is not None:
        input_df = input_df.unionByName(state_df, allowMissingColumns=True)
    timeline = Timeline.of(
        input_df, keys, ["_place"], split_points if associative else []
    )
    reduced_df = transform_groups(
        timeline.clustered(), timeline.groups, reduce_group, schema
    )
    if timeline.hot_keys:
        sorted_df = reduced_df.repartition(*keys).sortWithinPartitions(*keys, CHUNK_COL)
        reduced_df = transform_groups(sorted_df, keys, reduce_group, schema)
    return reduced_df.drop(CHUNK_COL)


@dataclass(frozen=True)
class Accumulator:
    """An incremental aggregate. ``add`` and ``merge`` return the updated accumulator."""

    create: Callable[[], Any]
    add: Callable[[Any, NamedTuple], Any]
    result: Callable[[Any], tuple]
    schema: str
    merge: Callable[[Any, Any], Any] | None = None


def combine_accumulators(*accumulators: Accumulator) -> Accumulator:
    """Combine accumulators into one, which supports ``merge`` only if all of them do."""

    def merge(left_states: list, right_states: list) -> list:
        return [
            acc.merge(*pair)
            for acc, *pair in zip(accumulators, left_states, right_states)
        ]

    return Accumulator(
        create=lambda: [acc.create() for acc in accumulators],
        add=lambda states, row: [
            acc.add(state, row) for acc, state in zip(accumulators, states)
        ],
        result=lambda states: tuple(
            v for acc, state in zip(accumulators, states) for v in acc.result(state)
        ),
        schema=", ".join(acc.schema for acc in accumulators),
        merge=merge if all(acc.merge for acc in accumulators) else None,
    )


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], logic: Accumulator, order: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key with the accumulator's result.

    With ``merge``, rows are pre-aggregated map-side and only accumulators are shuffled.
    Without it, a key's rows stream through one task in ``order``, so provide ``merge`` if keys
    can be skewed. Input rows from ``accumulate_by_key`` are restored as state rather than added.
    """
    key_fields = to_ddl_fields(df, keys)
    get_key = make_tuple_getter(df.columns, keys)

    def aggregate_partition(rows: Iterator[NamedTuple]) -> Iterator[tuple]:
        states = {}
        for row in rows:
            key = get_key(row)
            if serialized := getattr(row, ACCUMULATOR_COL, None):
                yield (*key, serialized)
                continue
            states[key] = logic.add(
                states[key] if key in states else logic.create(), row
            )
            if len(states) >= _MAX_OPEN_ACCUMULATORS:
                yield from _packed(states)
                states.clear()
        yield from _packed(states)

    def finalize_group(key: tuple, rows: Iterator[NamedTuple]) -> Iterator[tuple]:
        if logic.merge is None:
            state = logic.create()
            for row in rows:
                serialized = getattr(row, ACCUMULATOR_COL, None)
                state = (
                    pickle.loads(serialized) if serialized else logic.add(state, row)
                )
        else:
            state = reduce(
                logic.merge, (pickle.loads(partial_row[-1]) for partial_row in rows)
            )
        yield (*key, *logic.result(state))

    if logic.merge is not None:
        df = transform_rows(
            df, aggregate_partition, ", ".join([*key_fields, "_partial binary"])
        )
    sorted_df = df.repartition(*keys).sortWithinPartitions(
        *keys, *(() if logic.merge else order)
    )
    return transform_groups(
        sorted_df, keys, finalize_group, ", ".join([*key_fields, logic.schema])
    )


def accumulate_by_key(
    df: DataFrame, keys: Sequence[str], logic: Accumulator, order: Sequence[str]
) -> DataFrame:
    """Return each key's serialized accumulator so that it can be stored and resumed later.

    To resume, union these rows with the new input, leaving ``order`` null so they sort first.
    """
    serializing_logic = replace(
        logic,
        result=lambda state: (pickle.dumps(state),),
        schema=f"{ACCUMULATOR_COL} binary",
    )
    return aggregate_by_key(df, keys, serializing_logic, order)


def finalize_accumulators(state_df: DataFrame, logic: Accumulator) -> DataFrame:
    """Deserialize the output of ``accumulate_by_key`` and return each key with its result."""
    schema = ", ".join([*to_ddl_fields(state_df, state_df.columns[:-1]), logic.schema])
    return map_rows(
        state_df, lambda row: (*row[:-1], *logic.result(pickle.loads(row[-1]))), schema
    )


def _packed(states: dict[tuple, Any]) -> Iterator[tuple]:
    return ((*key, pickle.dumps(state)) for key, state in states.items())


def process_windows(
    df: DataFrame,
    keys: Sequence[str],
    window_ms: int,
    logic: Callable[[tuple, int, int, Iterator[NamedTuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``logic(key, start_ms, end_ms, rows)`` for each key and tumbling window.

    Rows are passed in time order and deduplicated, with their count in ``copies``. Select only
    the columns that ``logic`` needs: with just the timestamp, a window has at most ``window_ms``
    rows regardless of volume. Each result is prefixed with the key and the window bounds.
    """
    windowed_df = assign_tumbling_windows(df, window_ms)
    group_cols = [*keys, WINDOW_START_COL, END]
    distinct_df = count_by(windowed_df, windowed_df.columns, "copies")

    def process_window(group_key: tuple, rows: Iterator[NamedTuple]) -> Iterator[tuple]:
        return (
            (*group_key, *result)
            for result in logic(group_key[:-2], *group_key[-2:], rows)
        )

    sorted_df = distinct_df.repartition(*group_cols).sortWithinPartitions(
        *group_cols, "ts_ms"
    )
    output_schema = ", ".join([*to_ddl_fields(windowed_df, group_cols), schema])
    return transform_groups(sorted_df, group_cols, process_window, output_schema)
