"""Changelogs that represent table changes as inserts and before/after update pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"
DELETE = "-D"

WITHDRAWN = "withdrawn"


def changes(
    df: DataFrame, is_first: Column, old: Column, new: Column, value_col: str
) -> DataFrame:
    """Convert per-key value updates into changelog records, adding ``op`` and ``value_col``.

    A key's first row emits an insert. A row that changes the value emits a retraction of the
    old value followed by the new value. Unchanged rows emit nothing.
    """

    def make_record(op: str, value: Column) -> Column:
        return struct(lit(op).alias("op"), value.alias(value_col))

    records = when(is_first, array(make_record(INSERT, new))).when(
        ~old.eqNullSafe(new),
        array(make_record(UPDATE_BEFORE, old), make_record(UPDATE_AFTER, new)),
    )
    return df.select(
        *(column for column in df.columns if column != value_col), inline(records)
    )


def _join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's ``_old`` and ``_new`` values, with null where that side has no row."""
    values = struct(*(name for name in new_df.columns if name not in keys))
    combined_df = old_df.select(*keys, values.alias("_old")).unionByName(
        new_df.select(*keys, values.alias("_new")), allowMissingColumns=True
    )
    return combined_df.groupBy(*keys).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new")
    )


def compute_upsert_changelog(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changelog for upserting ``new_df`` into ``old_df``, with ``op`` first."""
    upserts = _join_old_and_new(old_df, new_df, keys).filter(isnotnull("_new"))
    changelog = changes(upserts, isnull("_old"), col("_old"), col("_new"), "_values")
    return changelog.select("op", *keys, "_values.*")


def compute_revisions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return inserted and updated rows, plus deleted rows flagged as ``withdrawn``."""
    changed_df = _join_old_and_new(old_df, new_df, keys).filter("NOT _old <=> _new")
    latest_df = changed_df.withColumn("_values", coalesce("_new", "_old"))
    return latest_df.select(*keys, "_values.*", isnull("_new").alias(WITHDRAWN))


def weight() -> Column:
    """Return a changelog record's row count delta: -1 for a retraction, otherwise 1."""
    return when(col("op").isin(UPDATE_BEFORE, DELETE), -1).otherwise(1)
