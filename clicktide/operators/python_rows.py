"""Adapters between Spark's Arrow batches and row-by-row Python functions.

Rows reach Python as named tuples with lossless integers and ``None`` for null, one Arrow batch
at a time, so a task's memory use does not grow with the size of its partition or of any group.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import clicktide

_ROWS_PER_BATCH = 2_048

# Ship the small amount of executor-side code with each task, so executors need no package install.
cloudpickle.register_pickle_by_value(clicktide)


def _values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path where it is lossless."""
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type):
        values = column.fill_null(0).to_numpy().astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return column.to_pylist()


def transform_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[NamedTuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Pass each partition's rows through a function that yields tuples matching ``schema``."""
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_row = namedtuple("Row", column_names, rename=True)._make
        input_rows = (
            row
            for batch in batches
            for row in map(make_row, zip(*map(_values, batch.columns)))
        )
        for output_rows in batched(partition_fn(input_rows), _ROWS_PER_BATCH):
            columns = zip(
                zip(*output_rows, strict=True), arrow_schema.types, strict=True
            )
            yield pa.record_batch(
                [pa.array(*column) for column in columns], schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def transform_groups(
    clustered_df: DataFrame,
    group_cols: Sequence[str],
    group_fn: Callable[[tuple, Iterator[NamedTuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``group_fn(group_key, rows)`` for each run of consecutive rows with the same group key.

    Unlike ``applyInPandas``, this never loads a whole group into memory and has negligible
    per-group overhead, which matters when most groups have one or two rows.
    """
    get_group_key = make_tuple_getter(clustered_df.columns, group_cols)

    def process_partition(rows: Iterator[NamedTuple]) -> Iterator[tuple]:
        for group_key, group_rows in groupby(rows, get_group_key):
            yield from group_fn(group_key, group_rows)

    return transform_rows(clustered_df, process_partition, schema)


def make_tuple_getter(
    columns: Sequence[str], selected: Sequence[str]
) -> Callable[[tuple], tuple]:
    """Return a function that extracts the selected columns from a row, always as a tuple."""
    indices = [columns.index(name) for name in selected]
    if len(indices) > 1:
        return itemgetter(*indices)
    return itemgetter(slice(indices[0], indices[0] + 1) if indices else slice(0))


def to_ddl_fields(df: DataFrame, columns: Sequence[str], prefix: str = "") -> list[str]:
    """Return a DDL field definition (name and type) for each of the given columns."""
    return [
        f"`{prefix}{name}` {df.schema[name].dataType.simpleString()}"
        for name in columns
    ]
