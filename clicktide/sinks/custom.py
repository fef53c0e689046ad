"""A sink for targets that Spark has no connector for, such as a key-value store."""

from collections.abc import Iterator
from typing import NamedTuple, Protocol

from pyspark import TaskContext
from pyspark.sql import DataFrame

from clicktide.operators.python_rows import transform_rows


class SinkWriter(Protocol):
    """A user-defined writer for an external store. Each task gets its own copy.

    A retried task writes its rows again, so ``put`` must be idempotent.
    """

    def open(self, partition_id: int, batch_id: int) -> None:
        """Open the connection before the task writes its first row."""

    def put(self, row: NamedTuple) -> tuple:
        """Write one row and return the resulting stored record."""

    def close(self) -> None:
        """Flush and close the connection. Called even if a write fails."""


def write_to_sink(
    df: DataFrame, writer: SinkWriter, batch_id: int, schema: str
) -> DataFrame:
    """Write rows to the sink from the executors and return the stored records.

    The writes are lazy and run when the result is materialized, so materialize it only once.
    """

    def write_partition(rows: Iterator[NamedTuple]) -> Iterator[tuple]:
        writer.open(TaskContext.get().partitionId(), batch_id)
        try:
            yield from map(writer.put, rows)
        finally:
            writer.close()

    return transform_rows(df, write_partition, schema)
