"""Tests for exactly-once batch writes to folder and table sinks."""

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from clicktide import storage
from clicktide.sinks.folders import BatchFolder
from clicktide.sinks.retention import find_superseded_paths
from clicktide.sinks.tables import counter_table, upsert_table
from clicktide.sources.literals import create_dataframe
from clicktide.streaming import history
from clicktide.streaming.runs import Batch

SCHEMA = "key string, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, values, SCHEMA).coalesce(1)


def test_batch_append_is_idempotent(spark, tmp_path, rows):
    sink = BatchFolder(spark, str(tmp_path), SCHEMA)
    assert sink.read().collect() == []
    for batch_id in (0, 0, 1):
        sink.append(rows(("a", batch_id)), batch_id)

    assert sorted(sink.read().collect()) == [("a", 0), ("a", 1)]
    assert sink.read(before=1).collect() == [("a", 0)]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_failed_write_leaves_no_partial_output_and_can_be_retried(
    spark, tmp_path, rows
):
    sink = BatchFolder(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(8).selectExpr(
        "'a' AS key", "IF(id = 7, raise_error('lost'), id) AS amount"
    )
    with pytest.raises(PySparkException):
        sink.append(failing_df, 0)
    assert sink.batch_ids() == []

    sink.append(rows(("a", 1)), 0)
    assert spark.read.parquet(str(tmp_path)).collect() == [("a", 1, 0)]


def test_counter_table_sums_deltas_and_drops_zero_rows(spark, tmp_path, rows):
    table = counter_table(spark, str(tmp_path), SCHEMA, ["key"], keep="amount <> 0")
    table.apply(rows(("a", 1), (None, 2)), 0)
    table.apply(rows(("a", -1), (None, 3)), 1)
    table.apply(rows(("a", -1), (None, 3)), 1)
    assert table.read().collect() == [(None, 5)]


def test_upsert_overwrites_unless_existing_version_is_higher(spark, tmp_path, rows):
    unversioned = upsert_table(spark, str(tmp_path / "plain"), SCHEMA, ["key"])
    versioned = upsert_table(
        spark, str(tmp_path / "versioned"), SCHEMA, ["key"], ["amount"]
    )
    for table in (unversioned, versioned):
        table.apply(rows(("a", 9)), 0)
        table.apply(rows(("a", 1)), 1)
    assert (unversioned.read().collect(), versioned.read().collect()) == (
        [("a", 1)],
        [("a", 9)],
    )


def test_automatic_snapshots_keep_earlier_versions_readable(spark, tmp_path, rows):
    table = counter_table(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in range(17):
        table.apply(rows(("a", 1)), batch_id)

    assert table.snapshots.batch_ids() == [7, 15]
    assert table.read().collect() == [("a", 17)]
    assert table.read(before=15).collect() == [("a", 15)]
    assert list(find_superseded_paths(spark, str(tmp_path))) == list(
        map(table.changes.batch_path, range(8))
    )


def test_temporary_folder_is_created_in_shared_dir_and_cleaned_up(spark):
    shared_dir = spark.conf.get(
        storage.CHECKPOINT_DIR_KEY, f"file:{tempfile.gettempdir()}"
    )
    with storage.temporary_folder(spark, "test") as temp_dir:
        assert temp_dir.startswith(shared_dir)
        assert storage.exists(spark, temp_dir)
    assert not storage.exists(spark, temp_dir)
    assert storage.exists(spark, shared_dir)


def test_staged_data_is_deleted_on_release_or_context_exit(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(storage, "_shared_folder", lambda _: str(tmp_path))
    with storage.Stages("test") as stages:
        first_df = stages.store(rows(("a", 1)))
        second_df = stages.store(first_df)
        stages.release(first_df)
        assert len(list(tmp_path.iterdir())) == 1
        assert second_df.collect() == [("a", 1)]
    assert not list(tmp_path.iterdir())


def test_finished_table_allows_retries_but_rejects_new_batches(spark, tmp_path, rows):
    table = counter_table(spark, str(tmp_path), SCHEMA, ["key"])
    for _ in range(2):
        table.apply(rows(("a", 1)), 0)
        assert table.finish().collect() == [("a", 1)]
    with pytest.raises(ValueError, match="after the end of input"):
        table.apply(rows(("a", 1)), 1)


def test_tiered_history_reads_compacted_folders_and_skips_superseded(
    spark, stream, rows, monkeypatch
):
    monkeypatch.setattr(history, "FAN_IN", 3)
    for batch_id in range(11):
        with Batch(rows(("a", batch_id)), batch_id, stream.run()) as batch:
            tiered_history = history.TieredHistory(
                batch, "rows", batch.rows.schema, "amount"
            )
            tiered_history.add(batch.rows)
            history_df = tiered_history.earlier()
        for path in find_superseded_paths(spark, str(stream.checkpoint)):
            shutil.rmtree(path)
        assert sorted(row.amount for row in history_df.collect()) == list(
            range(batch_id)
        )
    assert len({Path(file).parent for file in history_df.inputFiles()}) == 2
    assert len(list(stream.checkpoint.glob("carried/rows/*/batch_id=*"))) == 3


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note")
    storage.write_json(spark, path, {"kept": True})
    with pytest.raises(FileExistsError):
        storage.write_json(spark, path, {"kept": False})
    assert Path(path).read_text() == '{"kept": true}'
