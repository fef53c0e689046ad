"""Schema validation for Parquet files using only their footers."""

from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from clicktide.operators.python_rows import transform_rows
from clicktide.sinks.folders import to_struct_type


def _column_types(schema: StructType) -> set[tuple]:
    return {(field.name, field.dataType) for field in schema}


def validate_file_schemas(files_df: DataFrame, schema: str) -> None:
    """Raise unless the file at each ``path`` URI has exactly the declared columns and types.

    Executors check the footers with Arrow. Files that fail this check, including any on a file
    system that Arrow cannot open, are rechecked with Spark's reader, which is authoritative.
    """
    spark = files_df.sparkSession
    expected_types = _column_types(to_struct_type(schema))

    def needs_recheck(file: NamedTuple) -> bool:
        try:
            file_system, path = FileSystem.from_uri(
                file.path.replace("s3a://", "s3://", 1)
            )
            with file_system.open_input_file(path) as handle:
                return (
                    _column_types(from_arrow_schema(pq.read_schema(handle)))
                    != expected_types
                )
        except (OSError, TypeError, pa.ArrowException):
            return True

    repartitioned_df = files_df.repartition(spark.sparkContext.defaultParallelism)
    recheck_df = transform_rows(
        repartitioned_df, lambda rows: filter(needs_recheck, rows), "path string"
    )
    for (path,) in recheck_df.repartition(1).toLocalIterator():
        actual_schema = spark.read.parquet(unquote(path)).schema
        if _column_types(actual_schema) != expected_types:
            raise ValueError(
                f"input refused: expected {schema}, but {path} has {actual_schema.toDDL()}"
            )
