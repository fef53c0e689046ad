"""Commit log for consumer group offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clicktide.sinks.folders import BatchFolder
from clicktide.sources.tables import COMMIT_SCHEMA


class CommitLog:
    """A read-only table of existing offset commits plus a separate directory for new ones."""

    def __init__(self, spark: SparkSession, existing_path: str, output_path: str):
        self.existing = spark.read.schema(COMMIT_SCHEMA).parquet(existing_path)
        self.continued = BatchFolder(spark, output_path, COMMIT_SCHEMA)

    def read(self) -> DataFrame:
        return self.existing.union(self.continued.read())

    def of(self, group_id: str, topic: str) -> DataFrame:
        return self.read().filter(
            (col("group_id") == group_id) & (col("topic") == topic)
        )

    def commit(self, group_id: str, topic: str, offsets_df: DataFrame) -> None:
        """Commit one ``next_offset`` per ``partition_id``, with IDs above all earlier commits."""
        max_commit_id = self.read().agg(F.max("commit_id")).collect()[0][0] or 0
        min_partition_id = offsets_df.agg(F.min("partition_id")).collect()[0][0] or 0
        commits_df = offsets_df.withColumns(
            {
                "commit_id": col("partition_id") - min_partition_id + max_commit_id + 1,
                "group_id": lit(group_id),
                "topic": lit(topic),
            }
        )
        self.continued.append(
            commits_df, max(self.continued.batch_ids(), default=-1) + 1
        )
