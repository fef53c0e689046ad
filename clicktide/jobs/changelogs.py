"""Jobs that emit per-click changelogs or maintain tables from changelogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct

from clicktide.jobs.sql import VIEW_NAME, query_view
from clicktide.operators import changelog
from clicktide.operators.aggregates import get_max_row_per_key
from clicktide.operators.sizing import bloom_filter_by_keys
from clicktide.sinks.folders import BatchFolder, to_struct_type, empty_dataframe
from clicktide.sinks.tables import upsert_table
from clicktide.sources.streams import file_stream
from clicktide.streaming.ordered import for_each_ordered_batch
from clicktide.streaming.reports import ReportTable
from clicktide.streaming.running_sql import RunningQuery
from clicktide.streaming.runs import Batch, StreamRun, for_each_batch


def aggregate_changes(
    spark: SparkSession,
    run: StreamRun,
    group_by: Sequence[str],
    aggregates: Sequence[str],
    where: str = "true",
    view: str = VIEW_NAME,
) -> DataFrame:
    """Append the per-click changelog of an aggregate query, as inserts and before/after pairs.

    ``group_by`` holds SQL expressions over the view. Each aggregate is ``COUNT``, ``SUM``, ``AVG``,
    ``MIN`` or ``MAX`` of any expression, with or without ``DISTINCT``, and needs an alias:
    ``COUNT(DISTINCT url) AS urls``. A click that changes no value emits no rows.
    """
    query = RunningQuery.of(group_by, aggregates)
    stream = query_view(spark, run, view, query.inputs_sql(view, where))
    output = BatchFolder(
        spark, run.output, query.change_schema(empty_dataframe(spark, stream.schema))
    )
    for_each_ordered_batch(
        stream, run, lambda batch: output.append(query.changes(batch), batch.id)
    )
    return output.read()


def join_changelogs(
    spark: SparkSession,
    run: StreamRun,
    right_source: str,
    key: str,
    left_values: str,
    right_values: str,
    position: str = "batch_no",
) -> DataFrame:
    """Incrementally maintain the left join of two tables materialized from changelogs.

    ``run.source`` and ``right_source`` are changelog directories. Each record has a bigint
    ``position``, ``op``, the primary key columns declared in ``key``, and that side's values.
    Null keys never match. Only the change with the highest position applies for each key, so
    changes may arrive out of order or more than once.
    """
    keys = to_struct_type(key).names
    sides = {"left": (run.source, left_values), "right": (right_source, right_values)}
    # At the same position, the new row sorts after the retraction of the old one.
    version_cols = ["position", "is_present"]
    streams, tables = [], {}
    for side, (source, value_schema) in sides.items():
        schema = f"{position} bigint, op string, {key}, {value_schema}"
        stream = file_stream(spark, run, schema, source=source).select(
            *keys,
            col(position).alias("position"),
            (changelog.weight() > 0).alias("is_present"),
            struct(*to_struct_type(value_schema).names).alias(side),
        )
        streams.append(stream)
        tables[side] = upsert_table(
            spark, run.state_path(side), stream.schema, keys, version_cols
        )
    joined_table = ReportTable(
        spark, run, f"{key}, {left_values}, {right_values}", keys
    )

    def process_batch(batch: Batch) -> None:
        changes_df = batch.cache(batch.rows)

        def filter_changed_keys(df: DataFrame) -> DataFrame:
            return bloom_filter_by_keys(df, changes_df, keys)

        snapshots = []
        for side, table in tables.items():
            side_changes_df = changes_df.filter(isnotnull(side)).select(
                *table.schema.names
            )
            table.apply(
                get_max_row_per_key(side_changes_df, keys, version_cols), batch.id
            )
            snapshots.append(
                table.read(part=filter_changed_keys)
                .filter("is_present")
                .select(*keys, f"{side}.*")
            )
        left_df, right_df = snapshots
        joined_table.revise(
            left_df.join(right_df, keys, "left"), batch.id, filter_changed_keys
        )

    for_each_batch(
        streams[0].unionByName(streams[1], allowMissingColumns=True), run, process_batch
    )
    return joined_table.read()
