"""Skew-aware running aggregates over ordered rows.

``Window.partitionBy(key).orderBy(...)`` sorts all rows of a key in one task, and with no
key it sorts the whole table there. A ``Timeline`` instead splits each hot key into chunks of
consecutive rows, evaluates the window per chunk, and combines the result with the aggregate
of the preceding chunks. Other keys are not split and need only a regular window.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
)

from clicktide.operators.skew import is_key_hash_in, key_hash
from clicktide.session import (
    CHUNK_ROWS_KEY,
    get_max_chunks,
    get_setting,
    get_shuffle_partitions,
    estimate_num_tasks,
)

CHUNK_COL = "_piece"

_SAMPLES_PER_CHUNK = 32
_MIN_CHUNKS = 4
_CHUNKS_PER_TASK = 4

# A key's hash followed by the sort values at which its next chunk starts.
SplitPoint = tuple[int | None, ...]


@dataclass(frozen=True)
class Fold:
    """A running aggregate that can be computed in chunks.

    ``running`` aggregates over an ordered window frame, ``whole`` aggregates a chunk given
    each row's position, ``repeat`` builds the same fold over the per-chunk results, and
    ``combine`` merges the results for earlier and later rows.
    """

    running: Column
    whole: Callable[[Column], Column]
    repeat: Callable[[str], "Fold"]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before(self) -> "Fold":
        """Exclude the current row from the frame, so each key's first row gets null."""
        return replace(self, last_row=-1)


def total(value: Column | str) -> Fold:
    return Fold(
        F.sum(value), lambda _: F.sum(value), total, lambda a, b: coalesce(a + b, a, b)
    )


def highest(value: Column | str) -> Fold:
    return Fold(F.max(value), lambda _: F.max(value), highest, greatest)


def lowest(value: Column | str) -> Fold:
    return Fold(F.min(value), lambda _: F.min(value), lowest, least)


def latest(value: Column | str) -> Fold:
    """Return a fold that tracks the last non-null value."""
    return Fold(
        last(value, ignorenulls=True),
        lambda position: max_by(value, when(isnotnull(value), position)),
        latest,
        lambda earlier, later: coalesce(later, earlier),
    )


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> list[SplitPoint]:
    """Choose split points for hot keys from a sample that scales with the partition count.

    Split points affect only performance, never results, so they can be computed on a cheaper
    DataFrame with a similar distribution. Pass ``row_count`` if it is already known.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    max_chunks = max(
        get_max_chunks(spark), _CHUNKS_PER_TASK * estimate_num_tasks(spark, row_count)
    )
    chunk_size = max(
        get_setting(spark, CHUNK_ROWS_KEY), math.ceil(row_count / max_chunks)
    )
    if not keys:
        # Without a partition key, chunks are the only parallelism, so split small inputs too.
        chunk_size = min(chunk_size, max(row_count // _MIN_CHUNKS, 1))
    if row_count <= chunk_size:
        return []
    stride = min(_SAMPLES_PER_CHUNK, chunk_size)
    positions_df = df.sample(stride / chunk_size, seed=0).select(key_hash(keys), *order)
    sample = sorted(map(tuple, positions_df.collect()), key=_nulls_first_sort_key)
    split_points = set()
    for _, key_sample in groupby(sample, key=lambda position: position[0]):
        split_points.update(list(key_sample)[stride::stride])
    return sorted(split_points, key=_nulls_first_sort_key)


def _nulls_first_sort_key(position: SplitPoint) -> list[float]:
    return [-math.inf if value is None else value for value in position]


def _assign_chunks(
    df: DataFrame, position: Column, split_points: Sequence[SplitPoint]
) -> DataFrame:
    """Set ``_piece`` to the number of split points at or before ``position``, or 0 if it is null.

    This is a binary search with one projection per step, which Spark compiles into a single
    loop over the rows; a lambda expression would be interpreted and many times slower.
    Each step embeds only the split points it can probe, so each appears once in the plan.
    """
    df = df.withColumns({"_position": position, CHUNK_COL: lit(0)})
    for bit in reversed(range(len(split_points).bit_length())):
        midpoints_json = json.dumps(split_points[(1 << bit) - 1 :: 2 << bit])
        midpoint_sql = (
            f"get(from_json('{midpoints_json}', 'array<array<bigint>>'), {CHUNK_COL})"
        )
        df = df.withColumn(
            CHUNK_COL, expr(f"2 * {CHUNK_COL} + IF({midpoint_sql} <= _position, 1, 0)")
        )
    # The optimizer traces join keys by inlining their projections, which would double the
    # expression size at every step. A generator acts as a barrier to that inlining.
    return df.drop("_position").withColumn(CHUNK_COL, explode(array(CHUNK_COL)))


def _num_sort_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for a sort, or ``None`` if Spark's default is sufficient.

    Beyond one task per core, Spark sizes partitions by compressed bytes, but a sort needs
    many times that much memory.
    """
    num_tasks = estimate_num_tasks(spark, row_count)
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return num_tasks if num_tasks > min_parallelism else None


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create instances with ``Timeline.of``."""

    pieces: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot_keys: frozenset[int]
    backward: bool = False
    # Partition count for the pending repartition; None lets Spark decide.
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        split_points: Sequence[SplitPoint] | None = None,
        row_count: int | None = None,
    ) -> "Timeline":
        """Order rows by integer columns, nulls first. With no keys, the ordering is global.

        For narrow rows, pass ``row_count`` so that larger inputs produce more tasks rather
        than larger ones.
        """
        split_points = (
            find_split_points(df, keys, order, row_count)
            if split_points is None
            else split_points
        )
        hot_keys = frozenset(point[0] for point in split_points)
        if split_points:
            position = when(
                is_key_hash_in(keys, hot_keys), array(key_hash(keys), *order)
            )
            chunked_df = _assign_chunks(df, position, split_points)
        else:
            chunked_df = df.withColumn(
                CHUNK_COL, lit(0) if keys else _single_partition_key(order[0])
            )
        num_partitions = (
            _num_sort_partitions(df.sparkSession, row_count) if row_count else None
        )
        return cls(
            chunked_df, tuple(keys), tuple(order), hot_keys, tasks=num_partitions
        )

    @property
    def rows(self) -> DataFrame:
        return self.pieces.drop(CHUNK_COL)

    @property
    def groups(self) -> list[str]:
        """The columns to partition by."""
        return (
            [*self.keys, CHUNK_COL]
            if self.hot_keys or not self.keys
            else list(self.keys)
        )

    def then_by(self, *columns: str) -> "Timeline":
        """Add tie-breaker columns of any type for forward scans. Tied rows share a chunk."""
        return replace(self, order=(*self.order, *columns))

    def reversed(self) -> "Timeline":
        """Reverse the sort order to aggregate over following rows."""
        chunked_df = self.pieces.withColumn(CHUNK_COL, -col(CHUNK_COL))
        return replace(self, pieces=chunked_df, backward=not self.backward)

    def scan(self, **folds: Fold) -> "Timeline":
        """Add one column per fold. With hot keys, the folds' inputs are read a second time."""
        window = Window.partitionBy(*self.groups).orderBy(*self._sort_order())
        running_cols = {
            name: fold.running.over(_cumulative_window(window, fold))
            for name, fold in folds.items()
        }
        scanned_df = (
            self._placed(self.pieces) if self.tasks else self.pieces
        ).withColumns(running_cols)
        if not self.hot_keys:
            return replace(self, pieces=scanned_df, tasks=None)

        prefix_df = self.before_pieces(**folds)
        carry_df = prefix_df.toDF(*(f"_carried_{name}" for name in prefix_df.columns))
        join_condition = [
            col(name).eqNullSafe(col(f"_carried_{name}")) for name in self.groups
        ]
        combined_cols = {
            name: fold.combine(col(f"_carried_{name}"), col(name))
            for name, fold in folds.items()
        }
        # Safe to broadcast: with one row per chunk, its size is bounded by the split point count.
        joined_df = scanned_df.join(broadcast(carry_df), join_condition, "left")
        return replace(
            self,
            pieces=joined_df.withColumns(combined_cols).drop(*carry_df.columns),
            tasks=None,
        )

    def scan_chain(self, *scans: Mapping[str, Fold]) -> DataFrame:
        """Apply scans in sequence; each may reference columns added by earlier ones.

        Chaining ``scan`` calls would reread and reshuffle the input for every per-chunk
        aggregation. Here hot and non-hot keys are each read once, every row is shuffled once,
        and the aggregations reuse the hot keys' shuffle, which includes all of their columns.
        """

        def apply_scans(timeline: Timeline) -> DataFrame:
            return reduce(lambda acc, folds: acc.scan(**folds), scans, timeline).rows

        if not self.hot_keys:
            return apply_scans(self)
        is_hot = is_key_hash_in(self.keys, self.hot_keys)
        non_hot_timeline = replace(
            self, pieces=self.pieces.filter(~is_hot), hot_keys=frozenset()
        )
        # Spark reuses only identical shuffles, so pack the columns to prevent column pruning.
        payload = struct(
            *(name for name in self.pieces.columns if name not in self.groups)
        )
        hot_df = self.pieces.filter(is_hot).select(
            *self.groups, array(payload).alias("_packed")
        )
        shuffled_df = self._placed(hot_df).select(*self.groups, inline("_packed"))
        return apply_scans(non_hot_timeline).unionByName(
            apply_scans(replace(self, pieces=shuffled_df, tasks=None))
        )

    def before_pieces(self, **folds: Fold) -> DataFrame:
        """Return one row per hot-key chunk, with each fold over that key's preceding chunks."""
        position = self._position()
        chunk_aggs_df = (
            self.pieces.filter(is_key_hash_in(self.keys, self.hot_keys))
            .groupBy(*self.groups)
            .agg(*(fold.whole(position).alias(name) for name, fold in folds.items()))
        )
        chunk_window = Window.partitionBy(
            *self.keys or [_single_partition_key(CHUNK_COL)]
        ).orderBy(CHUNK_COL)
        preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        return chunk_aggs_df.withColumns(
            {
                name: fold.repeat(name).running.over(preceding_window)
                for name, fold in folds.items()
            }
        )

    def clustered(self) -> DataFrame:
        """Repartition and sort so that each chunk's rows are contiguous and in order."""
        return self._placed(self.pieces).sortWithinPartitions(
            *self.groups, *self._sort_order()
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        if self.tasks:
            return df.repartition(self.tasks, *self.groups)
        return df.repartition(*self.groups)

    def _sort_order(self) -> list[Column]:
        return [(desc if self.backward else asc)(name) for name in self.order]

    def _position(self) -> Column:
        """Return a sort key that increases in scan order, whether forward or backward."""
        if not self.backward:
            return struct(*self.order)
        return struct(
            *(func(name) for name in self.order for func in (isnull, bitwise_not))
        )


def _single_partition_key(column: str) -> Column:
    """Return a constant 0 key for small inputs. A literal would log a warning in every batch."""
    return F.hash(column) % 1


def _cumulative_window(window: WindowSpec, fold: Fold) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, fold.last_row)
