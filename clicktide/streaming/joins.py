"""Stream-stream joins that never drop a match, regardless of how late either side arrives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, stack

from clicktide.functions.times import HOUR_MS, floor_to
from clicktide.operators.sizing import near, bloom_filter_by_keys
from clicktide.operators.skew import salted_join
from clicktide.operators.time_joins import TIME_BUCKET_COL
from clicktide.sinks.folders import to_struct_type
from clicktide.sinks.tables import MergeTable, DataFrameTransform, upsert_table
from clicktide.streaming.history import TieredHistory
from clicktide.streaming.runs import Batch


def incremental_join(
    batch: Batch, left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the new inner join matches produced by this batch's left and right rows.

    Spark's stream-stream join pins a key to one state partition for the life of the query.
    Storing both histories as tables lets each batch salt whichever keys are currently skewed.
    Each history is scanned once, and only rows for the batch's keys are shuffled. If the join
    keys include a time bucket, the scan is also pruned to time ranges near the new rows.
    """
    left_history = TieredHistory(batch, "left", left.schema, order=keys[-1])
    right_history = TieredHistory(batch, "right", right.schema, order=keys[-1])
    new_left, new_right = (
        batch.cache(side.dropna(subset=list(keys))) for side in (left, right)
    )
    left_history.add(new_left)
    right_history.add(new_right)
    if batch.id == 0:
        return salted_join(new_left, new_right, keys)

    def read_candidates(history: TieredHistory, new_df: DataFrame) -> DataFrame:
        previous = (
            near(history.earlier(), new_df, TIME_BUCKET_COL, HOUR_MS)
            if TIME_BUCKET_COL in keys
            else history.earlier()
        )
        return batch.cache(bloom_filter_by_keys(previous, new_df, keys))

    old_left = read_candidates(left_history, new_right)
    old_right = read_candidates(right_history, new_left)
    return salted_join(new_left, old_right.union(new_right), keys).union(
        salted_join(old_left, new_right, keys)
    )


class UnmatchedTable:
    """A table of the rows that have no matching event yet (an incremental anti join).

    An event matches a row if it has the same key and its ``at_ms`` is between ``from_ms`` and
    ``from_ms + span_ms``, inclusive. That interval covers the end of one time bucket and the start
    of the next, so two timestamps per key and bucket suffice and no row-event pairs are built.
    """

    INTERNAL_COLUMNS = ("from_ms", TIME_BUCKET_COL, "answered")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        id_cols: Sequence[str],
        keys: Sequence[str],
        span_ms: int,
    ):
        self.columns = to_struct_type(schema).names
        self.keys = list(keys)
        self.span_ms = span_ms
        table_schema = (
            f"{schema}, from_ms bigint, {TIME_BUCKET_COL} bigint, answered boolean"
        )
        self.table = upsert_table(
            spark, path, table_schema, [*id_cols, TIME_BUCKET_COL], keep="NOT answered"
        )

    def update(self, batch: Batch, df: DataFrame, events: DataFrame) -> None:
        """Insert new unmatched rows and delete existing rows that now have a match."""
        batch_bounds = self._merge_slots(self._slot_entries(events))
        bounds_table = MergeTable(
            batch.spark,
            batch.run.state_path("slots"),
            batch_bounds.schema,
            self._merge_slots,
        )
        bounds_table.apply(batch_bounds, batch.id)

        candidate_cols = [*self.columns, "from_ms", TIME_BUCKET_COL]
        bucketed = df.withColumn(
            TIME_BUCKET_COL, floor_to(col("from_ms"), self.span_ms + 1)
        )
        candidates = bucketed.select(*candidate_cols, lit(True).alias("is_new"))
        if batch.id == 0:
            event_bounds = bounds_table.read()
        else:
            unmatched = self.table.read(
                batch.id, self._slots_of(bounds_table.applied(batch.id))
            )
            candidates = batch.cache(
                candidates.union(unmatched.select(*candidate_cols, lit(False)))
            )
            event_bounds = bounds_table.read(part=self._slots_of(candidates))

        match_condition = f"coalesce(last_ms >= from_ms OR next_ms <= from_ms + {self.span_ms}, false)"
        joined = salted_join(
            candidates, event_bounds, [*self.keys, TIME_BUCKET_COL], "left"
        )
        changes = joined.withColumn("answered", expr(match_condition)).filter(
            "is_new <> answered"
        )
        self.table.apply(changes, batch.id)

    def _slots_of(self, df: DataFrame) -> DataFrameTransform:
        return lambda stored: bloom_filter_by_keys(
            near(stored, df, TIME_BUCKET_COL, HOUR_MS),
            df,
            [*self.keys, TIME_BUCKET_COL],
        )

    def _slot_entries(self, events: DataFrame) -> DataFrame:
        """Emit each event as ``last_ms`` for its own bucket and ``next_ms`` for the previous one."""
        bucket = floor_to(col("at_ms"), self.span_ms + 1)
        entries = stack(
            lit(2),
            bucket,
            "at_ms",
            lit(None),
            bucket - self.span_ms - 1,
            lit(None),
            "at_ms",
        )
        valid_events = events.dropna(subset=[*self.keys, "at_ms"])
        return valid_events.select(
            *self.keys, entries.alias(TIME_BUCKET_COL, "last_ms", "next_ms")
        )

    def _merge_slots(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy(*self.keys, TIME_BUCKET_COL).agg(
            F.max("last_ms").alias("last_ms"), F.min("next_ms").alias("next_ms")
        )
