"""SQL jobs over the click stream that write append-only outputs, upsert tables and changelogs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clicktide.analytics.traffic import url_summary
from clicktide.operators import changelog
from clicktide.operators.sizing import bloom_filter_by_keys
from clicktide.sinks.folders import BatchFolder, empty_dataframe
from clicktide.sinks.tables import counter_table, upsert_table
from clicktide.sources.streams import click_stream
from clicktide.sources.tables import CLICK_SCHEMA
from clicktide.streaming.carry import running_totals
from clicktide.streaming.ordered import OrderedBatch, for_each_ordered_batch
from clicktide.streaming.runs import (
    Batch,
    StreamRun,
    append_stream,
    finalize_table,
    for_each_result,
)

VIEW_NAME = "click_stream"

_URL_COUNT_INPUT_SQL = "SELECT seq, user_id, nvl2(url, 1, 0) AS urls FROM {view}"
_CHANGELOG_SCHEMA = "seq bigint, op string, user_id string, url_count bigint"


def query_view(spark: SparkSession, run: StreamRun, view: str, sql: str) -> DataFrame:
    """Resolve a SQL query with the click stream registered as the temporary view ``view``."""
    click_stream(spark, run).createTempView(view)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.dropTempView(view)


def _upsert_results(
    results: DataFrame, run: StreamRun, keys: Sequence[str]
) -> DataFrame:
    table = upsert_table(results.sparkSession, run.output, results.schema, keys)
    for_each_result(
        results, run, "update", lambda batch: table.apply(batch.rows, batch.id)
    )
    return finalize_table(table, run)


def append_query(spark: SparkSession, run: StreamRun, sql: str) -> DataFrame:
    """Append the results of a query that references the stream as ``{clicks}``, without a view."""
    return append_stream(spark.sql(sql, clicks=click_stream(spark, run)), run)


def maintain_query(
    spark: SparkSession,
    run: StreamRun,
    sql: str,
    keys: Sequence[str],
    view: str = VIEW_NAME,
) -> DataFrame:
    """Materialize a streaming aggregate query as a table by upserting the changed keys."""
    return _upsert_results(query_view(spark, run, view, sql), run, keys)


def query_changes(
    spark: SparkSession,
    run: StreamRun,
    sql: str,
    keys: Sequence[str],
    view: str = VIEW_NAME,
) -> DataFrame:
    """Append an aggregate query's changelog: one insert or before/after pair per key and batch.

    Changes are written to ``output/changelog``, numbered by ``batch_no``, and the current
    result is materialized in ``output/table``.
    """
    results = query_view(spark, run, view, sql)
    table = upsert_table(spark, f"{run.output}/table", results.schema, keys)

    def build_changelog(updates: DataFrame, batch_id: int) -> DataFrame:
        previous_rows = table.read(
            batch_id, lambda stored: bloom_filter_by_keys(stored, updates, keys)
        )
        changes = changelog.compute_upsert_changelog(previous_rows, updates, keys)
        return changes.select(lit(batch_id).cast("bigint").alias("batch_no"), "*")

    changelog_sink = BatchFolder(
        spark,
        f"{run.output}/changelog",
        build_changelog(empty_dataframe(spark, results.schema), 0).schema,
    )

    def process_batch(batch: Batch) -> None:
        changelog_sink.append(build_changelog(batch.rows, batch.id), batch.id)
        table.apply(batch.rows, batch.id)

    for_each_result(results, run, "update", process_batch)
    return changelog_sink.read()


def summarize(
    spark: SparkSession,
    run: StreamRun,
    mode: str,
    definition: Callable[[DataFrame], DataFrame] = url_summary,
    keys: Sequence[str] = ("url",),
) -> DataFrame:
    """Run the same aggregation in ``batch`` mode for backfills or in ``stream`` mode."""
    if mode == "stream":
        return _upsert_results(definition(click_stream(spark, run)), run, keys)
    if mode != "batch":
        raise ValueError(f"mode must be 'batch' or 'stream', not {mode!r}")
    summary = definition(
        spark.read.schema(CLICK_SCHEMA).parquet(run.source, recursiveFileLookup=True)
    )
    summary.write.parquet(run.output)
    return spark.read.schema(summary.schema).parquet(run.output)


def _build_count_changelog(batch: OrderedBatch) -> DataFrame:
    running_counts = running_totals(
        batch, ["user_id"], click_no=lit(1), url_count=col("urls")
    )
    url_count = col("url_count")
    return changelog.changes(
        running_counts,
        col("click_no") == 1,
        url_count - col("urls"),
        url_count,
        "url_count",
    )


def url_count_changes(
    spark: SparkSession, run: StreamRun, view: str = VIEW_NAME
) -> DataFrame:
    """Append every change of ``COUNT(url)`` per user, as inserts and before/after pairs.

    Spark's update mode would emit one new value per user and batch. This job emits one change
    per click, including the retracted value.
    """
    changelog_sink = BatchFolder(spark, run.output, _CHANGELOG_SCHEMA)
    stream = query_view(spark, run, view, _URL_COUNT_INPUT_SQL.format(view=view))
    for_each_ordered_batch(
        stream,
        run,
        lambda batch: changelog_sink.append(_build_count_changelog(batch), batch.id),
    )
    return changelog_sink.read()


def activity_histogram(
    spark: SparkSession, run: StreamRun, view: str = VIEW_NAME
) -> DataFrame:
    """Maintain a histogram of users by URL count, updated incrementally from the changelog.

    Changes are written to ``output/changelog`` and the table to ``output/histogram``.
    """
    changelog_sink = BatchFolder(spark, f"{run.output}/changelog", _CHANGELOG_SCHEMA)
    schema = "url_count bigint, user_count bigint"
    nonzero_filter = "user_count <> 0"
    histogram = counter_table(
        spark, f"{run.output}/histogram", schema, ["url_count"], nonzero_filter
    )

    def process_batch(batch: OrderedBatch) -> None:
        changes = changelog_sink.store(_build_count_changelog(batch), batch.id)
        deltas = changes.groupBy("url_count").agg(
            F.sum(changelog.weight()).alias("user_count")
        )
        histogram.apply(deltas.filter(nonzero_filter), batch.id)

    stream = query_view(spark, run, view, _URL_COUNT_INPUT_SQL.format(view=view))
    for_each_ordered_batch(stream, run, process_batch)
    return finalize_table(histogram, run)
