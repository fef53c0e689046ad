"""An append-only file sink that writes each micro-batch exactly once."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktide import storage

BATCH_ID_COL = "batch_id"


def to_struct_type(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any union or join."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in to_struct_type(schema)
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Return the sorted IDs of the batches stored in a directory."""
    prefix = f"{BATCH_ID_COL}="
    names = storage.children(spark, path)
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


class BatchFolder:
    """A dataset stored under ``path/batch_id=N``, readable by any partition-aware reader.

    Batch appends are atomic and idempotent, which turns the at-least-once calls of
    ``foreachBatch`` into exactly-once output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.file_format = file_format
        self.partition_by = list(partition_by)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID_COL}={batch_id}"

    def batch_ids(self, before: int | None = None) -> list[int]:
        stored_ids = batch_ids(self.spark, self.path)
        return [
            batch_id for batch_id in stored_ids if before is None or batch_id < before
        ]

    def has(self, batch_id: int) -> bool:
        return storage.exists(self.spark, self.batch_path(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the columns declared in the schema, unless the batch already exists."""
        if self.has(batch_id):
            return
        writer = df.select(*self.schema.names).to(self.schema).write
        with storage.publishing(self.spark, self.batch_path(batch_id)) as temp_path:
            writer.format(self.file_format).partitionBy(self.partition_by).save(
                temp_path
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID lower than ``before``."""
        return self.read_batches(self.batch_ids(before)).drop(BATCH_ID_COL)

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        schema = StructType(list(self.schema)).add(BATCH_ID_COL, "long")
        paths = [self.batch_path(batch_id) for batch_id in batch_ids]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.format(self.file_format).schema(schema)
        return reader.option("basePath", self.path).load(paths).select(*schema.names)

    def store(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch and read it back so downstream steps avoid recomputing it."""
        self.append(df, batch_id)
        return self.read_batches([batch_id]).drop(BATCH_ID_COL)
