"""Replay stored tables through a streaming job, for backfills and restart testing.

With one delivery, a table is streamed in place without copying. With several, it is split by
arrival order, and the job restarts from its checkpoint after each delivery.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from clicktide import storage
from clicktide.session import REPLAY_DELIVERIES_KEY, get_setting
from clicktide.sources.tables import Table
from clicktide.sources.text_files import write_lines
from clicktide.streaming.runs import StreamRun

_DELIVERY_COL = "delivery"


@dataclass(frozen=True)
class Inbox:
    """A source directory and the staged deliveries to be moved into it."""

    spark: SparkSession
    source: str
    waiting: str | None = None

    def deliver(self, index: int) -> None:
        delivery_path = f"{self.waiting}/{_DELIVERY_COL}={index}"
        if self.waiting and storage.exists(self.spark, delivery_path):
            storage.move(self.spark, delivery_path, f"{self.source}/{index}")


def even_boundaries(rows: DataFrame, arrival: str, deliveries: int) -> list[int]:
    """Return ``arrival`` quantiles that split the rows into deliveries of roughly equal size."""
    if deliveries == 1:
        return []
    fractions = [index / deliveries for index in range(1, deliveries)]
    return (
        rows.agg(percentile_approx(arrival, fractions, 10 * deliveries)).collect()[0][0]
        or []
    )


def range_boundaries(rows: DataFrame, arrival: str, deliveries: int) -> list[int]:
    """Return equal-width ``arrival`` boundaries. Unlike approximate quantiles, these are exact."""
    low, high = rows.agg(F.min(arrival), F.max(arrival)).first()
    if low is None:
        return []
    return [low + (high - low) * index // deliveries for index in range(1, deliveries)]


@contextmanager
def inbox(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    boundaries: Sequence[int],
    as_text_files: bool = False,
) -> Iterator[Inbox]:
    """Stage a table's deliveries. Each boundary is the next delivery's inclusive lower bound."""
    if not boundaries and not as_text_files:
        yield Inbox(spark, table.path(data_dir))
        return
    boundary_flags = (
        (col(table.arrival) >= boundary).cast("int") for boundary in boundaries
    )
    df = table.read(spark, data_dir).withColumn(
        _DELIVERY_COL, sum(boundary_flags, lit(0))
    )
    with storage.temporary_folder(spark, "replay") as temp_dir:
        replay_source = Inbox(spark, f"{temp_dir}/inbox", f"{temp_dir}/waiting")
        if as_text_files:
            write_lines(df, replay_source.waiting, [_DELIVERY_COL])
        else:
            df.write.partitionBy(_DELIVERY_COL).parquet(replay_source.waiting)
        storage.make_folder(spark, replay_source.source)
        yield replay_source


@contextmanager
def text_folder(spark: SparkSession, data_dir: str, table: Table) -> Iterator[str]:
    """Write a table of lines back to text files and yield their temporary directory."""
    with storage.temporary_folder(spark, "text") as temp_dir:
        write_lines(table.read(spark, data_dir), f"{temp_dir}/files")
        yield f"{temp_dir}/files"


def create_temp_run(spark: SparkSession, source: str, purpose: str) -> StreamRun:
    """Create a run whose temporary output and checkpoint last until the application ends."""
    temp_dir = storage.create_temp_folder(spark, purpose)
    return StreamRun(
        source, output=f"{temp_dir}/output", checkpoint=f"{temp_dir}/checkpoint"
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataFrame],
    *tables: Table,
    deliveries: int = 1,
    cut: Callable[[DataFrame, str, int], list[int]] = even_boundaries,
    as_text_files: bool = False,
    end_of_input: bool = True,
    **parameters,
) -> DataFrame:
    """Replay the tables through a streaming job and return its output.

    The first table is the run's source; the paths of any others are passed as positional
    arguments. ``deliveries`` is a minimum, which ``spark.clicktide.replayDeliveries`` can raise.
    """
    deliveries = max(deliveries, get_setting(spark, REPLAY_DELIVERIES_KEY))
    with ExitStack() as stack:
        replay_sources = []
        for table in tables:
            boundaries = cut(table.read(spark, data_dir), table.arrival, deliveries)
            source_context = inbox(spark, data_dir, table, boundaries, as_text_files)
            replay_sources.append(stack.enter_context(source_context))
        primary_path, *other_paths = (
            replay_source.source for replay_source in replay_sources
        )
        run = create_temp_run(spark, primary_path, job.__name__)
        for index in range(deliveries):
            for replay_source in replay_sources:
                replay_source.deliver(index)
            current_run = replace(
                run, end_of_input=end_of_input and index == deliveries - 1
            )
            output_df = job(spark, current_run, *other_paths, **parameters)
    return output_df
