"""Strategies for assigning rows to numbered partitions (lanes) for parallel consumers.

Every strategy is deterministic across task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

# monotonically_increasing_id() stores a row's index within its Spark partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def _to_partition_id(value: Column, num_partitions: int) -> Column:
    if num_partitions < 2:
        raise ValueError(
            f"spreading rows takes at least two lanes, not {num_partitions}"
        )
    return pmod(value, lit(num_partitions)).cast("int")


def hash_partition_id(key: str, num_partitions: int) -> Column:
    """Assign partitions by key hash, so equal keys share a partition, as do all nulls."""
    return _to_partition_id(xxhash64(key), num_partitions)


def random_partition_id(id_col: str, num_partitions: int, seed: int = 0) -> Column:
    """Assign a pseudorandom partition that depends only on the row's unique ID and the seed."""
    return _to_partition_id(xxhash64(id_col, lit(seed)), num_partitions)


def row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def round_robin_partition_id(num_partitions: int, first_lane: int = 0) -> Column:
    """Assign partitions round-robin, with each task starting at its own offset.

    Apply it directly to a scan, where the row order is the same in every task attempt.
    """
    return _to_partition_id(
        row_index_in_partition() + spark_partition_id() + first_lane, num_partitions
    )
