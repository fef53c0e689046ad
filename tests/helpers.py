"""Test helpers for building small inputs and comparing results."""

import os
from collections import Counter
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.session import BROADCAST_BYTES_KEY, CHUNK_ROWS_KEY
from clicktide.sources.tables import CLICK_SCHEMA, FEED_SCHEMA
from clicktide.streaming.runs import StreamRun

# Force the large-input code paths on small inputs: split hot keys and disable broadcast joins.
LARGE_INPUT_CONF = {
    CHUNK_ROWS_KEY: "5",
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_table(path, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
    return str(path)


def add_sequence_numbers(rows, first_seq=0):
    """Prepend an arrival sequence number to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, first_seq)]


def collect_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def in_order(df, *columns):
    return [tuple(row) for row in df.orderBy(*columns).collect()]


class FileStream:
    """A file source that tests add files to, plus the job's output and checkpoint paths."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.source = self.folder / "source"
        self.output = self.folder / "output"
        self.checkpoint = self.folder / "checkpoint"
        self.source.mkdir(parents=True)
        self._files = count(1)

    def _arrive(self, suffix, write):
        file_number = next(self._files)
        staging_path = self.folder / f"{file_number}.{suffix}"
        write(staging_path)
        os.utime(staging_path, (file_number, file_number))
        staging_path.rename(self.source / staging_path.name)

    def add(self, rows, schema=CLICK_SCHEMA):
        self._arrive("parquet", lambda path: write_table(path, rows, schema))

    def add_text(self, text):
        self._arrive("txt", lambda path: path.write_bytes(text.encode()))

    def run(self, **options):
        """Build a StreamRun that processes one file per micro-batch by default."""
        paths = map(str, (self.source, self.output, self.checkpoint))
        return StreamRun(*paths, **{"files_per_batch": 1, **options})

    def forget_last_commit(self):
        """Delete the latest commit log entry to simulate a crash just after the batch's writes."""
        commits_dir = Path(self.run().stream_checkpoint) / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


class RequestReplyStreams:
    """Paired request and reply streams. Jobs use the request stream's output and checkpoint."""

    def __init__(self, folder):
        self.requests = FileStream(folder / "requests")
        self.replies = FileStream(folder / "replies")

    def add(self, requests=(), replies=()):
        self.requests.add(requests, FEED_SCHEMA)
        self.replies.add(replies, FEED_SCHEMA)

    def run(self, spark, job, end_of_input=False, **job_kwargs):
        run = self.requests.run(end_of_input=end_of_input)
        return job(spark, run, str(self.replies.source), **job_kwargs)


def collect_stage_metrics(spark, action):
    """Run an action and return the metrics of all its stages.

    In a long session, the status store evicts skipped stages first and then the oldest. So no
    executed stage is missing as long as a stage from just before the action is still retained.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    spark.range(1).collect()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = []
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        try:
            stages.append(context.statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError:
            if tracker.getStageInfo(stage_id):
                raise
    assert tracker.getStageInfo(first_stage_id - 1)
    return stages


def count_shuffled_rows(spark, action):
    """Return the total number of shuffle records written by an action."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def get_max_rows_per_task(spark, action):
    """Return the highest per-task average of shuffle records read across an action's stages."""
    stages = [
        stage for stage in collect_stage_metrics(spark, action) if stage.numTasks()
    ]
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _normalize_rows(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_key_mask = [not pa.types.is_floating(column.type) for column in columns]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: repr([v for v, is_key in zip(row, sort_key_mask) if is_key]),
    )


def assert_matches_sql(df, data_dir, sql):
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    actual_rows = _normalize_rows(df.toArrow())
    expected_rows = _normalize_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_values = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)
