"""Upserts and lookups on a wide-column table keyed by row key, column family and qualifier."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from clicktide.functions.text import words
from clicktide.operators.aggregates import get_max_row_per_key
from clicktide.operators.sizing import bloom_filter_by_keys
from clicktide.operators.skew import lookup_join
from clicktide.sinks.custom import SinkWriter, write_to_sink
from clicktide.sinks.folders import BatchFolder
from clicktide.sinks.tables import INITIAL_BATCH_ID, upsert_table
from clicktide.sources.streams import click_stream, file_stream
from clicktide.sources.tables import CELLS, CLICK_SCHEMA
from clicktide.streaming.runs import (
    Batch,
    StreamRun,
    finalize_table,
    for_each_batch,
    merge_stream_into_table,
)

CELL_KEYS = ("row_key", "col_family", "qualifier")
CELL_SCHEMA = "row_key string, col_family string, qualifier string, cell_value string"


@dataclass
class WordCellWriter:
    """Sink writer that stores each word as a column of a single wide row.

    The job's own table needs no connection. To also write to an external store, subclass
    this: connect in ``open``, send the cell in ``put`` and flush in ``close``.
    """

    row_key: str = "rowkey"
    col_family: str = "info"
    cell_value: str = "1"

    def open(self, partition_id: int, batch_id: int) -> None:
        pass

    def put(self, row: NamedTuple) -> tuple:
        return self.row_key, self.col_family, row.word, self.cell_value

    def close(self) -> None:
        pass


def put_words(
    spark: SparkSession,
    run: StreamRun,
    starting_cells: str,
    target: SinkWriter | None = None,
    file_format: str = "text",
) -> DataFrame:
    """Write each word in a stream of lines to a sink and upsert the resulting cells.

    Puts are idempotent, so words are deduplicated within each batch. Input in any format
    other than text must have a ``line_text`` column.
    """
    table = upsert_table(spark, run.output, CELL_SCHEMA, CELL_KEYS)
    table.apply(spark.read.schema(CELLS).parquet(starting_cells), INITIAL_BATCH_ID)

    def process_batch(batch: Batch) -> None:
        words_df = batch.rows.select(
            explode(words(col("line_text"))).alias("word")
        ).distinct()
        table.apply(
            write_to_sink(words_df, target or WordCellWriter(), batch.id, CELL_SCHEMA),
            batch.id,
        )

    for_each_batch(
        file_stream(spark, run, "line_text string", file_format), run, process_batch
    )
    return finalize_table(table, run)


def put_last_urls(
    spark: SparkSession, run: StreamRun, starting_cells: str
) -> DataFrame:
    """Upsert each user's latest URL into their ``info:last_url`` cell.

    Versions are ordered by timestamp, then ``seq``; a click replaces an initial cell with the
    same timestamp. The table stores ``seq``, so replaying even old input is idempotent.
    """
    version_cols = ["version_ms", "seq"]
    table = upsert_table(
        spark, run.output, f"{CELLS}, seq bigint", CELL_KEYS, version_cols
    )
    initial_df = spark.read.schema(CELLS).parquet(starting_cells)
    table.apply(initial_df.withColumn("seq", lit(None)), INITIAL_BATCH_ID)

    updates_df = (
        click_stream(spark, run)
        .dropna()
        .select(
            col("user_id").alias("row_key"),
            lit("info").alias("col_family"),
            lit("last_url").alias("qualifier"),
            col("url").alias("cell_value"),
            col("ts_ms").alias("version_ms"),
            "seq",
        )
    )
    cells_df = merge_stream_into_table(
        updates_df,
        run,
        table,
        lambda df: get_max_row_per_key(df, CELL_KEYS, version_cols),
    )
    return cells_df.drop("seq")


def enrich_clicks(
    spark: SparkSession, run: StreamRun, cells: str, col_family: str, qualifier: str
) -> DataFrame:
    """Append each click with the value and version of its user's cell, or nulls if unmatched.

    Each batch rereads the lookup table and filters it to the users in that batch.
    """
    output = BatchFolder(
        spark, run.output, f"{CLICK_SCHEMA}, cell_value string, version_ms bigint"
    )
    is_target_cell = (col("col_family") == col_family) & (col("qualifier") == qualifier)

    def process_batch(batch: Batch) -> None:
        cells_df = batch.spark.read.schema(CELLS).parquet(cells).filter(is_target_cell)
        lookup_df = cells_df.selectExpr(
            "row_key AS user_id", "cell_value", "version_ms"
        )
        pruned_lookup_df = batch.cache(
            bloom_filter_by_keys(lookup_df, batch.rows, ["user_id"])
        )
        output.append(lookup_join(batch.rows, pruned_lookup_df, ["user_id"]), batch.id)

    for_each_batch(click_stream(spark, run), run, process_batch)
    return output.read()
