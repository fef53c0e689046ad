"""Skew-aware joins that salt hot keys to distribute them across tasks."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from clicktide.session import (
    BROADCAST_BYTES_KEY,
    CHUNK_ROWS_KEY,
    get_max_chunks,
    get_setting,
)

_SALT_COLS = ("_left_salt", "_right_salt")
_BYTES_PER_FIELD = 16


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns, so that hot keys can be listed compactly regardless of their length.

    Colliding keys are only split the same way; they are never treated as equal.
    """
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def is_key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return whether a row's ``key_hash`` is in ``hashes``."""
    if not keys:
        return lit(True)
    # SQL text sends the list to the JVM in one call; isin() would make one call per value.
    keys_sql = ", ".join(f"`{key}`" for key in keys)
    hashes_sql = ", ".join(f"{value}L" for value in hashes)
    return expr(f"xxhash64({keys_sql}) IN ({hashes_sql})")


def _next_power_of_two(minimum: float) -> int:
    return 1 << (max(math.ceil(minimum), 1) - 1).bit_length()


def _choose_salt_grid(
    left_rows: int, right_rows: int, min_cells: float
) -> tuple[int, int]:
    """Choose power-of-two bucket counts per side that give enough cells with little replication."""
    num_cells = _next_power_of_two(min_cells)
    ideal_left_buckets = (
        math.sqrt(num_cells * left_rows / right_rows) if right_rows else num_cells
    )
    left_buckets = _next_power_of_two(min(ideal_left_buckets, num_cells, left_rows))
    return left_buckets, num_cells // left_buckets


def _unused_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


@dataclass(frozen=True)
class Salting:
    """A salting plan: the number of salt buckets on each side of a join, per hot key.

    A row is assigned to one bucket on its own side and replicated to every bucket of the other,
    so each pair matches in exactly one grid cell. Other keys use one cell and are not replicated.
    """

    keys: tuple[str, ...]
    grids: dict[int, tuple[int, int]]
    salts: tuple[str, str] = _SALT_COLS

    @classmethod
    def measure(
        cls, keys: Sequence[str], left: DataFrame, right: DataFrame | None
    ) -> "Salting":
        """Count rows per key and build a salting plan for the keys with the most row pairs.

        Without ``right``, only the left side is split, as outer joins require. Only the few
        hottest keys per partition need salting, since hash partitioning balances the rest.
        """
        spark = left.sparkSession
        chunk_rows = get_setting(spark, CHUNK_ROWS_KEY)
        max_chunks = get_max_chunks(spark)
        hashes_df = left.select(
            key_hash(keys).alias("hash"), lit(True).alias("is_left")
        )
        if right is not None:
            hashes_df = hashes_df.union(right.select(key_hash(keys), lit(False)))
        hot_key_stats = (
            hashes_df.groupBy("hash")
            .agg(
                count_if("is_left").alias("left"),
                count_if(~col("is_left")).alias("right"),
            )
            .withColumn(
                "work",
                greatest("left", "right", col("left").cast("double") * col("right")),
            )
            .filter(col("work") > chunk_rows)
            .orderBy(desc("work"))
            .limit(max_chunks)
            .collect()
        )
        work_per_cell = max(
            chunk_rows, sum(stats.work for stats in hot_key_stats) / max_chunks
        )
        grids = {
            stats.hash: _choose_salt_grid(
                stats.left, stats.right, stats.work / work_per_cell
            )
            for stats in hot_key_stats
            if stats.work > work_per_cell
        }
        return cls(tuple(keys), grids)

    @property
    def join_columns(self) -> list[str]:
        return [*self.keys, *self.salts] if self.grids else list(self.keys)

    def left(self, df: DataFrame) -> DataFrame:
        return self._salt(df, own=(self.salts[0], 0), other=(self.salts[1], 1))

    def right(self, df: DataFrame) -> DataFrame:
        return self._salt(df, own=(self.salts[1], 1), other=(self.salts[0], 0))

    def placed_left(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Salt and pre-partition the left side so that joins with a right side do not reshuffle it."""
        salted_df = self.left(df)
        if self.grids:
            # A join would widen the salts to a common type, and casting a key forces a reshuffle.
            salted_df = salted_df.withColumns(
                {salt: col(salt).cast("bigint") for salt in self.salts}
            )
        return salted_df.repartition(num_partitions, *self.join_columns)

    def share(self, id_col: str) -> Column:
        """Return a row's left-side salt bucket, which is 0 unless its key is hot."""
        return pmod(xxhash64(id_col), self._pieces(0))

    def _pieces(self, side: int) -> Column:
        """Return the salt bucket count for a row's key, using one set lookup per power of two."""
        num_buckets = lit(1)
        for count in sorted({grid[side] for grid in self.grids.values()} - {1}):
            hashes = [
                hash_value
                for hash_value, grid in self.grids.items()
                if grid[side] == count
            ]
            num_buckets = when(is_key_hash_in(self.keys, hashes), count).otherwise(
                num_buckets
            )
        return num_buckets

    def _salt(
        self, df: DataFrame, own: tuple[str, int], other: tuple[str, int]
    ) -> DataFrame:
        if not self.grids:
            return df
        # Hash the row instead of using a random number, so the salt is stable across task retries.
        return df.select(
            "*",
            pmod(xxhash64(*df.columns), self._pieces(own[1])).alias(own[0]),
            explode(sequence(lit(0), self._pieces(other[1]) - 1)).alias(other[0]),
        )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, detecting and salting hot keys first.

    Both inputs are read twice, so cache or materialize them if they are expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot salt a join of kind {how!r}")
    salting = Salting.measure(keys, left, right if how == "inner" else None)
    salting = replace(
        salting, salts=tuple(_unused_name(name, left, right) for name in _SALT_COLS)
    )
    joined_df = salting.left(left).join(salting.right(right), salting.join_columns, how)
    return joined_df.drop(*salting.salts)


def can_broadcast_row_count(spark: SparkSession, row_count: int, fields: int) -> bool:
    """Return whether ``row_count`` rows of fixed-width fields fit the session's broadcast limit."""
    return row_count * fields * _BYTES_PER_FIELD <= get_setting(
        spark, BROADCAST_BYTES_KEY
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed data fits the broadcast limit; false for nested schemas."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            return False
    total_bytes = df.agg(F.sum(row_bytes)).collect()[0][0] or 0
    return total_bytes <= get_setting(df.sparkSession, BROADCAST_BYTES_KEY)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized or cached lookup table, broadcasting it if small and salting otherwise."""
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, using null-safe equality."""
    right_keys = right.select(*(col(key).alias(f"_other_{key}") for key in keys))
    conditions = [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    return left.join(right_keys, conditions, "left_anti")
