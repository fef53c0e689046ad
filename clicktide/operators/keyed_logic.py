"""User-defined stateful processing of each key's rows in order, with event-time timers."""

import heapq
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from clicktide.operators.python_rows import (
    to_ddl_fields,
    transform_groups,
    transform_rows,
)
from clicktide.operators.timeline import CHUNK_COL, SplitPoint, Timeline, latest

SAVED_STATE_COL = "saved_state"
NEXT_TIMER_COL = "next_due_ms"
CURRENT_TIME_COL = "now_ms"

_IS_SEED_COL = "is_lead_in"
_KEY_PREFIX = "_key_"


class KeyState:
    """The state and pending timers of one key.

    ``value`` is any picklable object and starts as ``None``; assign to it to update the state.
    ``now_ms`` is the stream's current event time, available to logic with timers.
    """

    def __init__(self, key: tuple):
        self.key = key
        self.value: Any = None
        self.now_ms: int | None = None
        self._queue: list[tuple[int, int]] = []
        self._timers: set[int] = set()

    def clear(self) -> None:
        self.value = None

    def set_timer(self, time_ms: int) -> None:
        """Schedule ``on_timer`` for when event time next advances to ``time_ms`` or beyond.

        Setting a timer that is already pending is a no-op.
        """
        if time_ms not in self._timers:
            self._timers.add(time_ms)
            heapq.heappush(self._queue, (max(time_ms, self.now_ms + 1), time_ms))

    def _expire(self, until_ms: int) -> Iterator[int]:
        while self._queue and self._queue[0][0] <= until_ms:
            self.now_ms, time_ms = heapq.heappop(self._queue)
            self._timers.remove(time_ms)
            yield time_ms
        self.now_ms = until_ms

    def _save(self) -> tuple[bytes | None, int | None]:
        if self.value is None and not self._queue:
            return None, None
        return pickle.dumps((self.value, self._queue)), (
            self._queue[0][0] if self._queue else None
        )

    def _restore(self, serialized: bytes) -> None:
        self.value, self._queue = pickle.loads(serialized)
        self._timers = {time_ms for _, time_ms in self._queue}


Handler = Callable[[Any, KeyState], Iterable[tuple] | None]
EndHandler = Callable[[KeyState], Iterable[tuple]]


@dataclass(frozen=True)
class KeyedLogic:
    """Callbacks ``on_row(row, state)`` and ``on_timer(time_ms, state)`` yielding ``schema`` tuples.

    Stateful logic is sequential, so a key's rows normally stream through a single task. If the
    state depends only on the latest row of some kind, set ``overwrites`` to a SQL predicate
    matching those rows. A matching row must fully determine the state value, and all other rows
    must leave it unchanged. Hot keys are then processed in chunks, each seeded by replaying the
    last matching row before it.
    """

    on_row: Handler
    schema: str
    on_timer: Handler | None = None
    overwrites: str | None = None

    def __post_init__(self):
        if self.on_timer and self.overwrites:
            raise ValueError(
                "pending timers do not follow from one row; split the key instead"
            )

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


def _add_state_seed_rows(timeline: Timeline, overwrites: str) -> Timeline:
    """Prepend to each chunk a copy of the last preceding row that determines the state."""
    sets_state = expr(overwrites) | isnotnull(SAVED_STATE_COL)
    last_state_row = latest(when(sets_state, struct(*timeline.rows.columns)))
    seed_df = (
        timeline.before_pieces(_row=last_state_row)
        .filter(isnotnull("_row"))
        .select("_row.*", CHUNK_COL)
    )
    flagged_df = seed_df.withColumn(_IS_SEED_COL, lit(1))
    return replace(timeline, pieces=timeline.pieces.unionByName(flagged_df))


def run_keyed_logic(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    logic: KeyedLogic,
    state_df: DataFrame | None = None,
    until_ms: int | None = None,
    splits: Sequence[SplitPoint] | None = None,
) -> DataFrame:
    """Run the logic per key; unpack the output with ``extract_results`` and ``extract_states``.

    ``state_df`` holds the initial states; if it is omitted, no final states are saved either.
    Logic with timers requires a ``now_ms`` column that is non-decreasing in ``order_by`` order.
    After a key's last row, its timers fire up to ``until_ms``.
    """
    df = df.withColumn(SAVED_STATE_COL, lit(None).cast("binary"))
    should_save_state = state_df is not None
    if should_save_state:
        df = df.unionByName(
            state_df.select(*keys, SAVED_STATE_COL), allowMissingColumns=True
        )
    df = df.withColumn(_IS_SEED_COL, lit(0))
    timeline = Timeline.of(df, keys, order_by, splits if logic.overwrites else [])
    if timeline.hot_keys:
        timeline = _add_state_seed_rows(timeline, logic.overwrites)

    state_fields = [
        *to_ddl_fields(df, keys, _KEY_PREFIX),
        f"{SAVED_STATE_COL} binary",
        f"{NEXT_TIMER_COL} bigint",
        f"{CHUNK_COL} int",
    ]
    null_result = (None,) * len(logic.columns)
    null_state = (None,) * len(state_fields)
    on_row = logic.on_row
    on_timer = logic.on_timer
    key_count = len(keys)

    def fire_timers(state: KeyState, now_ms: int) -> Iterator[tuple]:
        for time_ms in state._expire(now_ms):
            for result in on_timer(time_ms, state) or ():
                yield (*result, *null_state)

    def process_group(group_key: tuple, rows: Iterator[NamedTuple]) -> Iterator[tuple]:
        state = KeyState(group_key[:key_count])
        has_prior_state = False
        for row in rows:
            if row.saved_state is not None:
                state._restore(row.saved_state)
                has_prior_state = True
                continue
            if on_timer:
                yield from fire_timers(state, row.now_ms)
            has_prior_state = has_prior_state or row.is_lead_in
            for result in on_row(row, state) or ():
                if not row.is_lead_in:
                    yield (*result, *null_state)
        if on_timer and until_ms is not None:
            yield from fire_timers(state, until_ms)
        if should_save_state:
            serialized, next_timer_ms = state._save()
            if serialized is not None or has_prior_state:
                yield (*null_result, *state.key, serialized, next_timer_ms, row[-1])

    schema = ", ".join([logic.schema, *state_fields])
    return transform_groups(
        timeline.clustered(), timeline.groups, process_group, schema
    )


def extract_results(output_df: DataFrame, logic: KeyedLogic) -> DataFrame:
    return output_df.filter(isnull(CHUNK_COL)).select(*logic.columns)


def extract_states(output_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the final state of each key, which is null if the logic cleared it."""
    key_cols = [col(f"{_KEY_PREFIX}{key}").alias(key) for key in keys]
    final_state = max_by(struct(SAVED_STATE_COL, NEXT_TIMER_COL), CHUNK_COL).alias(
        "_last"
    )
    state_df = output_df.filter(isnotnull(CHUNK_COL))
    return state_df.groupBy(*key_cols).agg(final_state).select(*keys, "_last.*")


def flush_states(
    state_df: DataFrame, keys: Sequence[str], on_end: EndHandler, schema: str
) -> DataFrame:
    """Call ``on_end(state)`` for each saved state and return the rows it yields."""

    def flush_partition(rows: Iterator[NamedTuple]) -> Iterator[tuple]:
        for *key, serialized in rows:
            state = KeyState(tuple(key))
            state._restore(serialized)
            yield from on_end(state)

    return transform_rows(
        state_df.select(*keys, SAVED_STATE_COL), flush_partition, schema
    )


@dataclass(frozen=True)
class TwoInputLogic:
    """Callbacks for two inputs that share one state per key; see ``KeyedLogic``.

    ``on_end(state)`` emits a key's remaining state at the end of input.
    """

    on_left: Handler
    on_right: Handler
    schema: str
    overwrites: str | None = None
    on_end: EndHandler | None = None

    def on_either(self) -> KeyedLogic:
        """Return single-input logic that dispatches on a row's ``side``, ``left`` or ``right``."""
        on_left, on_right = self.on_left, self.on_right
        return KeyedLogic(
            lambda row, state: (on_left if row.side == "left" else on_right)(
                row, state
            ),
            self.schema,
            overwrites=self.overwrites,
        )
