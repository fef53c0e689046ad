"""Incrementally maintained reports that recompute only the rows affected by each batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from clicktide.functions.times import HOUR_MS
from clicktide.operators.changelog import WITHDRAWN, compute_revisions
from clicktide.operators.sizing import Ranges, bloom_filter_by_keys
from clicktide.operators.windows import WINDOW_START_COL
from clicktide.sinks.folders import to_struct_type, empty_dataframe
from clicktide.sinks.tables import MergeTable, DataFrameTransform, upsert_table, whole
from clicktide.streaming.runs import Batch, StreamRun, finalize_table, for_each_batch


class ReportTable:
    """A job output table that supports inserts, updates and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        run: StreamRun,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.run, self.keys = run, keys
        table_schema = StructType(list(to_struct_type(schema))).add(
            WITHDRAWN, "boolean"
        )
        self.table = upsert_table(
            spark, run.output, table_schema, keys, keep=f"NOT {WITHDRAWN}"
        )

    def revise(
        self, df: DataFrame, batch_id: int, row_filter: DataFrameTransform = whole
    ) -> None:
        """Replace the rows selected by ``row_filter`` with ``df``, writing only the changes."""
        if batch_id == 0:
            changes = df.withColumn(WITHDRAWN, lit(False))
        else:
            changes = compute_revisions(
                self.table.read(batch_id, row_filter).drop(WITHDRAWN), df, self.keys
            )
        self.table.apply(changes, batch_id)

    def read(self, *internal_columns: str) -> DataFrame:
        return finalize_table(self.table, self.run, WITHDRAWN, *internal_columns)


@dataclass(frozen=True)
class UpdateScope:
    """Defines which report rows a changed total can affect.

    Affected rows match the total on ``keys``. If either duration is set, their window also starts
    at most ``back_ms`` before or ``ahead_ms`` after the total's window start.
    """

    keys: Sequence[str] = ()
    back_ms: int = 0
    ahead_ms: int = 0

    def around(
        self, changed: DataFrame
    ) -> tuple[DataFrameTransform, DataFrameTransform]:
        """Return filters for the affected report rows and the totals needed to recompute them."""
        span_ms = self.back_ms + self.ahead_ms
        ranges = (
            Ranges.covering(changed, WINDOW_START_COL, HOUR_MS)
            if span_ms
            else Ranges(WINDOW_START_COL, None)
        )

        def make_filter(back_ms: int, ahead_ms: int) -> DataFrameTransform:
            return lambda df: bloom_filter_by_keys(
                ranges.narrow(df, back_ms, ahead_ms), changed, self.keys
            )

        return make_filter(self.back_ms, self.ahead_ms), make_filter(span_ms, span_ms)


def maintain_report(
    stream: DataFrame,
    run: StreamRun,
    totals: MergeTable,
    aggregate_batch: Callable[[Batch], DataFrame],
    build_report: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    reach: UpdateScope,
) -> DataFrame:
    """Merge each batch's aggregates into ``totals`` and refresh the report derived from them."""
    spark = stream.sparkSession
    report = ReportTable(
        spark, run, build_report(empty_dataframe(spark, totals.schema)).schema, keys
    )

    def process_batch(batch: Batch) -> None:
        totals.apply(aggregate_batch(batch), batch.id)
        report_filter, totals_filter = (
            reach.around(totals.applied(batch.id)) if batch.id else (whole, whole)
        )
        report.revise(
            report_filter(build_report(totals.read(part=totals_filter))),
            batch.id,
            report_filter,
        )

    for_each_batch(stream, run, process_batch)
    return report.read()
