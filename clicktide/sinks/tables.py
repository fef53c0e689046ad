"""Keyed tables on plain Parquet, updated incrementally by micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktide import storage
from clicktide.operators.aggregates import sum_by, get_max_row_per_key
from clicktide.sinks.folders import BATCH_ID_COL, BatchFolder, to_struct_type

# Readers skip underscore-prefixed directories and treat ``status=final`` as a partition.
CHANGES_DIR = "_changes"
SNAPSHOTS_DIR = "_snapshots"
FINAL_PARTITION = "status=final"

# The batch ID under which a table's initial data is stored.
INITIAL_BATCH_ID = -1

_BATCHES_PER_SIZE_CHECK = 8

# Filters a table to a subset of its keys; it must keep or drop all rows of a key.
DataFrameTransform = Callable[[DataFrame], DataFrame]


def whole(rows: DataFrame) -> DataFrame:
    return rows


class MergeTable:
    """A merge-on-read table stored as its latest snapshot plus subsequent change batches.

    ``merge`` reduces these rows, which include their ``batch_id``, to one per key, and ``keep``
    is a SQL predicate that filters out deleted rows. Each batch writes only its changes. A new
    snapshot is taken when the changes reach the size of the previous one, so the bytes written
    stay proportional to the changes. Nothing is overwritten, so a retried batch can still read
    the table's earlier state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        keep: str = "true",
    ):
        self.spark = spark
        self.schema = to_struct_type(schema)
        self.changes = BatchFolder(spark, f"{path}/{CHANGES_DIR}", self.schema)
        self.snapshots = BatchFolder(spark, f"{path}/{SNAPSHOTS_DIR}", self.schema)
        self.final = f"{path}/{FINAL_PARTITION}"
        self.merge = merge
        self.keep = keep

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Idempotently apply a batch's changes, which must have at most one row per key."""
        if storage.exists(self.spark, self.final) and not self.changes.has(batch_id):
            raise ValueError("more input arrived after the end of input was declared")
        self.changes.append(changes_df, batch_id)
        snapshot_ids, pending_ids = self._current()
        if pending_ids and len(pending_ids) % _BATCHES_PER_SIZE_CHECK == 0:
            if self._bytes(self.changes, pending_ids) >= self._bytes(
                self.snapshots, snapshot_ids
            ):
                self.snapshots.append(self.read(), pending_ids[-1])

    def finish(self, *internal_columns: str) -> DataFrame:
        """Publish the table as plain Parquet, one row per key. Further changes are rejected."""
        df = self.read().drop(*internal_columns)
        if not storage.exists(self.spark, self.final):
            with storage.publishing(self.spark, self.final) as temp_path:
                df.write.parquet(temp_path)
        return self.spark.read.schema(df.schema).parquet(self.final)

    def read(
        self, before: int | None = None, part: DataFrameTransform = whole
    ) -> DataFrame:
        """Read the current state, or the state before the given batch, filtered by ``part``."""
        snapshot_ids, pending_ids = self._current(before)
        df = part(self._rows(snapshot_ids, pending_ids))
        if len(snapshot_ids) + len(pending_ids) > 1:
            df = self.merge(df)
        return df.filter(self.keep).select(*self.schema.names).to(self.schema)

    def applied(self, batch_id: int) -> DataFrame:
        """Return the changes applied by a batch."""
        return self.changes.read_batches([batch_id]).drop(BATCH_ID_COL)

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Return the rows that ``read`` would merge, for callers that aggregate them anyway."""
        return self._rows(*self._current(before)).drop(BATCH_ID_COL)

    def _current(self, before: int | None = None) -> tuple[list[int], list[int]]:
        snapshot_ids = self.snapshots.batch_ids(before)[-1:]
        change_ids = self.changes.batch_ids(before)
        return snapshot_ids, [
            batch_id for batch_id in change_ids if [batch_id] > snapshot_ids
        ]

    def _rows(self, snapshot_ids: list[int], pending_ids: list[int]) -> DataFrame:
        df = self.changes.read_batches(pending_ids)
        return (
            df.union(self.snapshots.read_batches(snapshot_ids)) if snapshot_ids else df
        )

    def _bytes(self, folder: BatchFolder, batch_ids: list[int]) -> int:
        return sum(
            storage.size_in_bytes(self.spark, folder.batch_path(n)) for n in batch_ids
        )


def counter_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keys: Sequence[str],
    keep: str = "true",
) -> MergeTable:
    """Create a table that merges changes by summing the non-key columns per key."""
    return MergeTable(
        spark, path, schema, lambda rows: sum_by(rows.drop(BATCH_ID_COL), keys), keep
    )


def upsert_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keys: Sequence[str],
    version: Sequence[str] = (),
    keep: str = "true",
) -> MergeTable:
    """Create a table that upserts by key, unless the existing row has a higher ``version``."""
    order_cols = [*version, BATCH_ID_COL]
    return MergeTable(
        spark,
        path,
        schema,
        lambda rows: get_max_row_per_key(rows, keys, order_cols),
        keep,
    )
