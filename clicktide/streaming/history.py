"""Append-only job state that never expires, with tiered compaction to limit the folder count."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clicktide.sinks.folders import BATCH_ID_COL, BatchFolder
from clicktide.sinks.retention import FAN_IN, TIER_PREFIX
from clicktide.streaming.runs import Batch


class TieredHistory:
    """A named history of rows appended by a job's batches. Every batch must append and read.

    Every ``FAN_IN`` folders in a tier are compacted into one folder in the next. The batch ID
    alone determines which folders make up the history, and their count grows logarithmically.
    Files are sorted by ``order`` so that scans can skip them using file statistics.
    """

    def __init__(self, batch: Batch, name: str, schema: StructType, order: str):
        self.batch = batch
        self.name = name
        self.schema = schema
        self.order = order

    def add(self, rows: DataFrame) -> None:
        self.batch.meanwhile(
            self._tier(1).append, rows.sortWithinPartitions(self.order)
        )

    def earlier(self) -> DataFrame:
        """Return the rows from all previous batches."""
        tier_dfs, width = [], 1
        while not tier_dfs or width <= self.batch.id:
            num_folders = self.batch.id // width
            tier_dfs.append(
                self._read(
                    width, range(num_folders - num_folders % FAN_IN, num_folders)
                )
            )
            width *= FAN_IN
        return reduce(DataFrame.union, tier_dfs)

    def _read(self, width: int, folder_ids: range) -> DataFrame:
        """Read folders from a tier. Only the last may be missing, and it is compacted on demand."""
        tier = self._tier(width)
        if folder_ids and width > 1 and not tier.has(last_id := folder_ids[-1]):
            lower_tier_df = self._read(
                width // FAN_IN, range(last_id * FAN_IN, (last_id + 1) * FAN_IN)
            )
            tier.append(lower_tier_df.sortWithinPartitions(self.order), last_id)
        return tier.read_batches(folder_ids).drop(BATCH_ID_COL)

    def _tier(self, width: int) -> BatchFolder:
        """Return the tier whose folders each contain ``width`` batches."""
        path = self.batch.run.state_path(f"{self.name}/{TIER_PREFIX}{width}")
        return BatchFolder(self.batch.spark, path, self.schema)
