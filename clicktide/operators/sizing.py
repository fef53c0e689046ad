"""Tune parallelism and prune data based on an input's size and value ranges."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull

from clicktide.functions.times import floor_to
from clicktide.session import (
    BROADCAST_BYTES_KEY,
    TASK_ROWS_KEY,
    get_setting,
    get_shuffle_partitions,
    clone_session,
    estimate_num_tasks,
)

# Typical size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 1024 * 1024

# Approximate minimum size of a narrow row in a compressed shuffle file.
_SHUFFLED_ROW_BYTES = 16

_MAX_BLOCKS = 4_096
_MAX_RANGES = 16

# Broadcast size of one 64-bit Bloom filter word, and the minimum useful number of words.
_BYTES_PER_FILTER_WORD = 64
_MIN_FILTER_WORDS = 1_024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate without running a job; for stored data it uses file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is small enough to be scanned by a single task.

    Use this before expensive per-row work. Larger inputs are returned unchanged.
    """
    if estimate_size_bytes(df) >= _ROW_GROUP_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Apply ``repartition_if_small`` unless the input has at least one file per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = repartition_if_small(df)
    return (
        df
        if repartitioned_df is df or len(df.inputFiles()) >= num_cores
        else repartitioned_df
    )


def create_aggregation_session(
    spark: SparkSession, row_count: int, fanout: int = 1
) -> SparkSession:
    """Clone the session, tuned to aggregate ``row_count`` stored rows, each in ``fanout`` groups.

    Spark sizes tasks by compressed bytes, but a hash table of narrow rows is many times larger.
    These settings scale the number of tasks with the row count instead of growing each task, both
    in scans and after shuffles. A scan task still reads at least one whole row group.
    """
    num_tasks = estimate_num_tasks(spark, row_count * fanout)
    task_bytes = get_setting(spark, TASK_ROWS_KEY) * _SHUFFLED_ROW_BYTES
    settings = {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        # This is also the minimum split size, and the default 4 MB can hold a million rows.
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
    }
    return clone_session(spark, settings)


@dataclass(frozen=True)
class Ranges:
    """A small set of inclusive value ranges for a column; ``bounds=None`` matches all values.

    The ranges are pushed down to the Parquet scan, which uses statistics to skip most of a long
    history. A single range is not enough, as one outlier from a reset clock would make it span
    all the data.
    """

    column: str
    bounds: list[tuple[int, int]] | None

    @classmethod
    def covering(cls, df: DataFrame, column: str, width: int) -> "Ranges":
        """Build ranges from value blocks of size ``width``; with too many blocks, match everything."""
        blocks = (
            df.filter(isnotnull(column))
            .groupBy(floor_to(col(column), width))
            .agg(F.min(column).alias("low"), F.max(column).alias("high"))
            .orderBy("low")
            .limit(_MAX_BLOCKS + 1)
            .collect()
        )
        if not blocks or len(blocks) > _MAX_BLOCKS:
            return cls(column, None if blocks else [])
        gaps = [(prev.high, curr.low) for prev, curr in pairwise(blocks)]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        endpoints = sorted(
            [
                blocks[0].low,
                blocks[-1].high,
                *(bound for gap in widest_gaps for bound in gap),
            ]
        )
        return cls(column, list(zip(endpoints[::2], endpoints[1::2])))

    def narrow(self, df: DataFrame, lookback: int = 0, lookahead: int = 0) -> DataFrame:
        """Filter to rows within these ranges, each extended by ``lookback`` and ``lookahead``."""
        if not self.bounds:
            return df if self.bounds is None else df.limit(0)
        predicates = (
            f"`{self.column}` BETWEEN {low - lookback}L AND {high + lookahead}L"
            for low, high in self.bounds
        )
        return df.filter(" OR ".join(predicates))


def near(
    history_df: DataFrame, reference_df: DataFrame, column: str, width: int
) -> DataFrame:
    """Prune ``history_df`` to a few ranges covering all ``column`` values in ``reference_df``."""
    return Ranges.covering(reference_df, column, width).narrow(history_df)


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it; false positives are possible.

    Uses a blocked Bloom filter, a table of 64-bit words sized by the broadcast limit rather than
    the row count. Matching is null-safe, and rows with the same key are all kept or all dropped.
    """
    if not keys:
        return df
    broadcast_limit = get_setting(df.sparkSession, BROADCAST_BYTES_KEY)
    num_words = max(broadcast_limit // _BYTES_PER_FILTER_WORD, _MIN_FILTER_WORDS)
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_sql = f"pmod({hash_sql}, {num_words})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & 63))" for n in (40, 46, 52)
    )
    bloom_df = keys_df.groupBy(expr(word_sql).alias("_word")).agg(
        expr(f"bit_or({mask_sql}) AS _bits")
    )
    might_contain = expr(f"{word_sql} = _word AND (({mask_sql}) & ~_bits) = 0")
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
