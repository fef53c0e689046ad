"""Tests for the relay, ingestion, parsing and upsert jobs."""

import math
import os
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from clicktide import storage
from clicktide.jobs import cells, ingest, relay
from clicktide.plans import words
from clicktide.plans.ingest import (
    PARSE_CLICK_FILES_SQL,
    click_stream_ingest,
    compact_click_table,
    parse_click_files,
)
from clicktide.plans.relay import (
    CLICK_FILE_STREAM_SQL,
    click_file_stream,
    redistribute_clicks,
)
from clicktide.plans.sql_parts import utc_date
from clicktide.sources import footers
from clicktide.sources.tables import (
    CELLS,
    CLICK_LINES,
    CLICK_LOG,
    CLICK_SCHEMA,
    LINE_SCHEMA,
    TEXT_LINES,
)
from tests.helpers import (
    assert_matches_sql,
    collect_multiset,
    add_sequence_numbers,
    write_table,
)


def test_each_text_file_is_copied_once(spark, stream):
    stream.add_text('a, "b"\n\n  \na, "b"')
    relay.copy_lines(spark, stream.run(), label="raw")
    stream.add_text("c\n")
    lines = Counter(
        row.line_text for row in relay.copy_lines(spark, stream.run(), "raw").collect()
    )
    assert lines == {'raw> a, "b"': 2, "raw> ": 1, "raw>   ": 1, "raw> c": 1}


def test_skips_files_older_than_max_file_age(spark, stream):
    stream.add_text("new")
    os.utime(stream.source / "1.txt")
    run = stream.run(max_file_age="7d")
    relay.copy_lines(spark, run)
    stream.add_text("ancient")
    assert relay.copy_lines(spark, run).collect() == [("new",)]


def test_follow_user_writes_matching_clicks_as_text(spark, stream):
    stream.add(
        add_sequence_numbers(
            [("Mary", "./home", 1000), ("mary", "./cart", 2000), (None, "", 0)]
        )
    )
    relay.follow_user(spark, stream.run(), "Mary")
    output_text = "".join(
        path.read_text() for path in stream.output.glob("text/*/part-*")
    )
    assert output_text == "Filter> Event{user='Mary', url='./home', timestamp=1000}\n"


@pytest.mark.parametrize("fixture", ["small_tables", "awkward"])
def test_repartitioning_colocates_users_or_balances_rows(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    clicks = collect_multiset(CLICK_LOG.read(spark, tables))
    rows = redistribute_clicks(spark, tables).collect()
    mean_size = clicks.total() / 4
    tolerances = {"by_user": math.inf, "random": 6 * math.sqrt(mean_size), "even": 1}
    for branch, tolerance in tolerances.items():
        branch_rows = [row for row in rows if row.branch == branch]
        partition_sizes = Counter(row.lane for row in branch_rows)
        assert Counter(row[1:5] for row in branch_rows) == clicks
        assert sorted(partition_sizes) == [0, 1, 2, 3]
        assert all(
            abs(size - mean_size) <= tolerance for size in partition_sizes.values()
        )
        user_partitions = {(row.user_id, row.lane) for row in branch_rows}
        is_colocated = len(user_partitions) == len({row.user_id for row in branch_rows})
        assert is_colocated == (branch == "by_user")


def test_ingest_adds_utc_date_and_ingestion_time(spark, awkward):
    started_ms = time.time_ns() // 1_000_000
    ingested_df = click_stream_ingest(spark, awkward)
    ended_ms = time.time_ns() // 1_000_000
    time_columns = (
        f"make_timestamp(ts_ms * 1000) AS event_time, {utc_date('ts_ms')} AS event_date"
    )
    assert_matches_sql(
        ingested_df.drop("ingested_ms"),
        awkward,
        f"SELECT *, {time_columns} FROM click_log",
    )
    assert all(
        started_ms <= row.ingested_ms <= ended_ms for row in ingested_df.collect()
    )


@pytest.mark.parametrize(
    "schema, row",
    [
        (f"{CLICK_SCHEMA}, extra int", (1, "a", "u", 1, 1)),
        ("seq bigint, user_id string, ts_ms bigint", (1, "a", 1)),
        ("seq bigint, user_id string, url string, ts_ms int", (1, "a", "u", 1)),
    ],
    ids=["extra", "missing", "retyped"],
)
def test_schema_mismatch_in_one_file_fails_the_load(spark, stream, schema, row):
    stream.add([(0, "a", "u", 1)])
    stream.add([row], schema)
    with pytest.raises(StreamingQueryException, match="input refused"):
        ingest.load_clicks(spark, stream.run(files_per_batch=None))
    assert not list(stream.output.glob("batch_id=*"))


def test_schema_validation_covers_empty_files_and_rereads_only_suspect_files(
    spark, stream, monkeypatch
):
    reread_paths = []
    monkeypatch.setattr(
        footers, "unquote", lambda path: reread_paths.append(path) or path
    )
    stream.add([(0, "a", None, 1)])
    stream.add([], "seq bigint, user_id string, url string")
    with pytest.raises(StreamingQueryException, match="input refused"):
        ingest.load_clicks(spark, stream.run())
    assert [path.rpartition("/")[2] for path in reread_paths] == ["2.parquet"]


def test_deduplication_rejects_out_of_order_batches(spark, stream):
    stream.add([(9, "a", "u", 1)])
    stream.add([(1, "a", "u", 1)])
    with pytest.raises(StreamingQueryException, match="seq 1 came after 9"):
        ingest.drop_resent_clicks(spark, stream.run())


@pytest.mark.parametrize(
    "query, sql",
    [
        (words.batch_word_count, words.BATCH_WORD_COUNT_SQL),
        (words.stream_word_count, words.STREAM_WORD_COUNT_SQL),
        (click_file_stream, CLICK_FILE_STREAM_SQL),
        (parse_click_files, PARSE_CLICK_FILES_SQL),
    ],
    ids=["batch words", "stream words", "copy", "parse"],
)
def test_preserves_byte_order_mark_on_first_line(spark, tmp_path, query, sql):
    for table in (TEXT_LINES, CLICK_LINES):
        write_table(table.path(tmp_path), [(0, "f", "\ufeffa, u, 1")], LINE_SCHEMA)
    assert_matches_sql(query(spark, str(tmp_path)), tmp_path, sql)


@pytest.mark.parametrize("fixture", ["awkward", "empty_tables"])
def test_compaction_preserves_clicks_and_writes_one_file_per_date(
    spark, request, fixture
):
    tables = request.getfixturevalue(fixture)
    compacted_df = compact_click_table(spark, tables)
    expected_sql = f"SELECT *, {utc_date('ts_ms')} AS event_date FROM click_log"
    assert_matches_sql(compacted_df.drop("file_path"), tables, expected_sql)
    files = compacted_df.select("event_date", "file_path").distinct().collect()
    assert len(files) == len(dict(files)) == len({path for _, path in files})


def test_compaction_rewrites_only_changed_partitions_and_recovers_from_crash(
    spark, stream, monkeypatch
):
    def run_compaction():
        return ingest.compact_clicks(spark, stream.run(), file_rows=4).collect()

    def fail_between_renames(spark, source, target):
        if "_staged/1/" in source:
            raise OSError("power cut")
        original_move(spark, source, target)

    stream.add(
        add_sequence_numbers(("a", "u", ts_ms) for ts_ms in [-1, None, *range(7)])
    )
    initial_rows = run_compaction()
    original_move = storage.move
    stream.add(
        add_sequence_numbers([("a", "u", 0)] * 3 + [("a", "u", None)], first_seq=9)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(storage, "move", fail_between_renames)
        run_compaction()

    recovered_rows = run_compaction()
    assert sorted(row.seq for row in recovered_rows) == list(range(13))
    assert [row.ts_ms for row in initial_rows if row in recovered_rows] == [-1]
    rows_per_file = Counter(
        row.file_path for row in recovered_rows if "1970-01-01" in row.file_path
    )
    assert len(rows_per_file) <= 5 and max(rows_per_file.values()) <= 4
    assert sorted(run_compaction()) == sorted(recovered_rows)
    assert spark.read.parquet(str(stream.output / "table")).count() == 13


def test_every_line_is_parsed_or_quarantined_with_its_file_name(spark, stream):
    file_name = "edge 1+2%.txt"
    (stream.source / file_name).write_text(
        "Bob, ./cart, 2000\nuser, url, ms\n\nBob, ./cart, 2000\n"
    )
    clicks_df = ingest.parse_files(spark, str(stream.source), str(stream.output))
    quarantine_df = spark.read.parquet(str(stream.output / "quarantine"))
    assert collect_multiset(clicks_df) == {(file_name, "Bob", "./cart", 2000): 2}
    assert sorted(quarantine_df.collect()) == [
        (file_name, "", "blank"),
        (file_name, "user, url, ms", "bad_time"),
    ]


def test_backfill_is_idempotent(spark, tmp_path):
    log_path = write_table(tmp_path / "log.parquet", [(7, "a", "u", 1)], CLICK_SCHEMA)
    line_rows = add_sequence_numbers(
        ("f", text) for text in ("a, u, 1", "b, u, 2", "b,u,2", "junk")
    )
    lines_path = write_table(tmp_path / "lines.parquet", line_rows, LINE_SCHEMA)
    for _ in range(2):
        merged_df = ingest.backfill(
            spark, log_path, lines_path, str(tmp_path / "merged")
        )
        assert sorted(merged_df.collect()) == [
            ("file", 1, "b", "u", 2),
            ("log", 7, "a", "u", 1),
        ]
        assert spark.read.parquet(str(tmp_path / "merged" / "quarantine")).count() == 1


def test_custom_sink_receives_lifecycle_calls_and_replay_is_idempotent(spark, stream):
    store_dir = stream.folder / "store"
    store_dir.mkdir()

    class FileCellWriter(cells.WordCellWriter):
        def open(self, partition_id, batch_id):
            self.path, self.buffer = store_dir / f"{batch_id}-{partition_id}", []

        def put(self, row):
            self.buffer.append(row.word)
            return super().put(row)

        def close(self):
            self.path.write_text(" ".join(self.buffer))

    initial_cells_path = write_table(
        stream.folder / "cells.parquet", [("rowkey", "info", "a", "old", 9)], CELLS
    )
    stream.add_text("a b  a")
    for _ in range(2):
        cells_df = cells.put_words(
            spark, stream.run(), initial_cells_path, FileCellWriter()
        )
        assert sorted(cells_df.collect()) == [
            ("rowkey", "info", word, "1") for word in "ab"
        ]
        stream.forget_last_commit()
    written_words = [
        word for path in store_dir.iterdir() for word in path.read_text().split()
    ]
    assert sorted(written_words) == ["a", "b"]


def test_redelivered_clicks_do_not_overwrite_newer_url(spark, stream):
    initial_cells_path = write_table(
        stream.folder / "cells.parquet", [("a", "info", "last_url", "z", 5)], CELLS
    )
    clicks = add_sequence_numbers([("a", "y", 5), ("a", "x", 5), ("a", "older", 4)])
    stream.add(clicks)
    stream.add(clicks[:1])
    cells_df = cells.put_last_urls(spark, stream.run(), initial_cells_path)
    assert cells_df.collect() == [("a", "info", "last_url", "x", 5)]
