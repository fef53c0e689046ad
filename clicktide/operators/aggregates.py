"""Grouped aggregations and top-k selection, all with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
)

from clicktide.session import get_shuffle_partitions


def count_by(df: DataFrame, keys: Sequence[str | Column], output_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_best")
    )
    return (
        max_rows.filter(isnotnull("_best")).select(*keys, "_best.*").select(*df.columns)
    )


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with the 1-based row number in ``place``.

    Spark plans this as a group limit on both sides of the shuffle, so a task sends at most
    ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def explode_ranges(
    ranges: DataFrame, start_col: str, end_col: str, output_col: str, run_length: int
) -> DataFrame:
    """Explode each row into one row per integer from ``start_col`` to ``end_col``, inclusive.

    Long ranges are split into chunks and repartitioned across the cluster before being exploded.
    """
    chunk_starts = explode(sequence(start_col, end_col, lit(run_length)))
    chunks = ranges.withColumn(start_col, chunk_starts)
    num_partitions = get_shuffle_partitions(ranges.sparkSession)
    values = sequence(start_col, least(col(start_col) + (run_length - 1), end_col))
    return chunks.repartition(num_partitions, *chunks.columns).withColumn(
        output_col, explode(values)
    )
