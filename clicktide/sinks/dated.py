"""A date-partitioned Parquet table whose partitions are rewritten as new rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    isnull,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from clicktide import storage
from clicktide.sinks.folders import BatchFolder
from clicktide.sinks.retention import REPLACED_DIR

DATE_COL = "event_date"

_STAGING_DIR = "_staged"


class DatePartitionedTable:
    """A table that compacts appended batches into date partitions with a target file size.

    Compaction writes all affected partitions under ``_staged/N``, where N is the last batch
    included, and then swaps them in. It is committed once that directory exists, and the next
    compaction swaps in any partitions left there. A partition is unavailable only between two
    renames. Its previous files are retained under ``_replaced``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, file_rows: int):
        if file_rows < 1:
            raise ValueError("a file must be allowed at least one row")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_rows = file_rows

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def compact(self, source: BatchFolder) -> None:
        """Compact batches added since the last compaction, rewriting only affected partitions."""
        storage.make_folder(self.spark, self.path)
        staged_names = storage.children(self.spark, f"{self.path}/{_STAGING_DIR}")
        last_staged_id = max(
            (int(name) for name in staged_names if name.isdigit()), default=-1
        )
        self._swap_in(last_staged_id)
        if new_ids := [
            batch_id for batch_id in source.batch_ids() if batch_id > last_staged_id
        ]:
            self._stage(
                source.read_batches(new_ids).select(*source.schema.names), new_ids[-1]
            )
            self._swap_in(new_ids[-1])

    def _stage(self, new_df: DataFrame, last_batch_id: int) -> None:
        # Dates have low cardinality, so the collected list and the broadcast table stay small.
        days = [
            day for (day,) in new_df.select(unix_date(DATE_COL)).distinct().collect()
        ]
        is_changed = unix_date(DATE_COL).isin(days) | (
            isnull(DATE_COL) & lit(None in days)
        )
        df = new_df.unionByName(self.read().filter(is_changed))
        file_counts_df = df.groupBy(col(DATE_COL).alias("_date")).agg(
            ceil(count("*") / self.file_rows).alias("_files")
        )
        # A hash bucket that exceeds the row limit rolls over into a second file, so files are at
        # least half full on average.
        repartitioned_df = (
            df.join(broadcast(file_counts_df), col(DATE_COL).eqNullSafe(col("_date")))
            .repartition(DATE_COL, pmod(xxhash64(*df.columns), "_files"))
            .select(*df.columns)
        )
        with storage.publishing(
            self.spark, f"{self.path}/{_STAGING_DIR}/{last_batch_id}"
        ) as temp_path:
            repartitioned_df.write.option(
                "maxRecordsPerFile", self.file_rows
            ).partitionBy(DATE_COL).parquet(temp_path)

    def _swap_in(self, last_batch_id: int) -> None:
        staged_dir, replaced_dir = (
            f"{self.path}/{subdir}/{last_batch_id}"
            for subdir in (_STAGING_DIR, REPLACED_DIR)
        )
        for partition in storage.children(self.spark, staged_dir):
            if partition.startswith(f"{DATE_COL}="):
                if storage.exists(self.spark, f"{self.path}/{partition}"):
                    storage.move(
                        self.spark,
                        f"{self.path}/{partition}",
                        f"{replaced_dir}/{partition}",
                    )
                storage.move(
                    self.spark, f"{staged_dir}/{partition}", f"{self.path}/{partition}"
                )
