"""Read and write directories of UTF-8 text files.

A file too large for one task may be stored as part files in a ``file_name=NAME`` partition.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    replace,
    url_decode,
    url_encode,
    when,
)

from clicktide import storage
from clicktide.operators.lanes import row_index_in_partition
from clicktide.operators.python_rows import transform_groups

# Readers strip a byte order mark (BOM) at the start of a file. If the first line itself starts
# with one, an extra BOM is prepended on write to preserve it.
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line, with ``file_name`` (the base name) and ``line_text``."""
    if any(name.startswith("file_name=") for name in storage.children(spark, path)):
        lines = spark.read.schema("value string, file_name string").text(path)
        encoded_name = coalesce("file_name", lit(""))
    else:
        lines = spark.read.text(path, recursiveFileLookup=True)
        encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return lines.select(
        url_decode(encoded_name).alias("file_name"), col("value").alias("line_text")
    )


def write_lines(lines: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write lines as text files partitioned by ``partition_by`` and ``file_name``.

    Rebalancing keeps a small file in one part and splits a large one across several tasks.
    """
    partition_cols = [*partition_by, "file_name"]
    sorted_df = (
        lines.withColumn("file_name", url_encode("file_name"))
        .hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols, "line_id")
    )
    if not lines.filter(col("line_text").startswith(_BYTE_ORDER_MARK)).isEmpty():
        escaped_df = transform_groups(
            sorted_df, partition_cols, _mark_first_line, sorted_df.schema.toDDL()
        )
        sorted_df = escaped_df.sortWithinPartitions(*partition_cols, "line_id")
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(path)


def _mark_first_line(_: tuple, lines: Iterator[NamedTuple]) -> Iterator[tuple]:
    first_line = next(lines)
    prefix = (
        _BYTE_ORDER_MARK if first_line.line_text.startswith(_BYTE_ORDER_MARK) else ""
    )
    yield first_line._replace(line_text=prefix + first_line.line_text)
    yield from lines


def escape_line(line: Column) -> Column:
    """Escape a file's leading BOM so the line round-trips. Assumes each task writes one file."""
    needs_bom = (row_index_in_partition() == 0) & line.startswith(_BYTE_ORDER_MARK)
    return when(needs_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)
