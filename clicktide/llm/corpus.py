"""Shared corpus helpers. Operators expect an integer ``doc_id`` and a ``text`` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from clicktide.operators.skew import can_broadcast_row_count


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that reference documents by id.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically
    greatest text is kept. Only ids are shuffled unless duplicates exist.
    """
    docs = docs.filter(isnotnull("doc_id"))
    max_rows_per_id = (
        docs.groupBy("doc_id").agg(count("*").alias("rows")).agg(F.max("rows"))
    )
    if (max_rows_per_id.first()[0] or 0) <= 1:
        return docs
    window = Window.partitionBy("row.doc_id").orderBy(desc("row.text"), to_json("row"))
    rows = docs.select(struct("*").alias("row"))
    return (
        rows.withColumn("rank", row_number().over(window))
        .filter("rank = 1")
        .select("row.*")
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, then apply ``deduplicate_by_id``."""
    return deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "text"))


def prefilter_for_join(docs: DataFrame, materialized_df: DataFrame) -> DataFrame:
    """Drop documents absent from ``materialized_df`` before a join, if its ids can be broadcast."""
    ids = materialized_df.select("doc_id")
    if can_broadcast_row_count(docs.sparkSession, ids.count(), 1):
        return docs.join(broadcast(ids), "doc_id", "left_semi")
    return docs


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return a ``good`` flag per labeled document, using the lowest ``quality`` on conflict."""
    valid_labels = labels.filter(isnotnull("doc_id") & isnotnull("quality"))
    return valid_labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))


def sample_rows(materialized_df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of at most ``size`` rows, independent of partitioning."""
    row_hash = xxhash64(*materialized_df.columns, lit(seed))
    # Prefilter by hash; otherwise every task would return its own top ``size`` rows.
    fraction = (1.1 * size + 100) / max(materialized_df.count(), 1)
    return (
        materialized_df.filter(row_hash < (2 * fraction - 1) * 2.0**63)
        .orderBy(row_hash)
        .limit(size)
    )
