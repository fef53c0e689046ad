"""Retention helpers that find directories no longer needed by readers or retries."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from clicktide import storage
from clicktide.sinks.folders import BATCH_ID_COL, batch_ids
from clicktide.sinks.tables import CHANGES_DIR, SNAPSHOTS_DIR

# History tier ``of-N`` holds N batches per entry; FAN_IN entries compact into one in the next tier.
TIER_PREFIX = "of-"
FAN_IN = 16

# Directory where a table retains the files replaced by compaction.
REPLACED_DIR = "_replaced"


def find_superseded_paths(spark: SparkSession, root_dir: str) -> Iterator[str]:
    """Yield the superseded paths of all tables and histories under a directory."""
    names = storage.children(spark, root_dir)
    if SNAPSHOTS_DIR in names:
        yield from _find_snapshotted_paths(spark, root_dir)
    elif tier_sizes := [
        int(name.removeprefix(TIER_PREFIX))
        for name in names
        if name.startswith(TIER_PREFIX)
    ]:
        yield from _find_compacted_paths(spark, root_dir, tier_sizes)
    elif REPLACED_DIR in names:
        replaced_dir = f"{root_dir}/{REPLACED_DIR}"
        yield from (
            f"{replaced_dir}/{name}" for name in storage.children(spark, replaced_dir)
        )
    else:
        for name in names:
            path = f"{root_dir}/{name}"
            if (
                "=" not in name
                and not name.startswith("_")
                and not storage.is_file(spark, path)
            ):
                yield from find_superseded_paths(spark, path)


def _find_snapshotted_paths(spark: SparkSession, table_dir: str) -> Iterator[str]:
    """Yield the paths superseded by the second-latest snapshot.

    That snapshot is retained because the latest snapshot's batch may be retried.
    """
    snapshot_ids = batch_ids(spark, f"{table_dir}/{SNAPSHOTS_DIR}")
    if len(snapshot_ids) < 2:
        return
    for subdir, max_id in (
        (SNAPSHOTS_DIR, snapshot_ids[-2] - 1),
        (CHANGES_DIR, snapshot_ids[-2]),
    ):
        stored_ids = batch_ids(spark, f"{table_dir}/{subdir}")
        yield from (
            f"{table_dir}/{subdir}/{BATCH_ID_COL}={n}"
            for n in stored_ids
            if n <= max_id
        )


def _find_compacted_paths(
    spark: SparkSession, history_dir: str, tier_sizes: list[int]
) -> Iterator[str]:
    compacted_until = 0
    for tier_size in sorted(tier_sizes, reverse=True):
        tier_dir = f"{history_dir}/{TIER_PREFIX}{tier_size}"
        stored_ids = batch_ids(spark, tier_dir)
        yield from (
            f"{tier_dir}/{BATCH_ID_COL}={n}"
            for n in stored_ids
            if n * tier_size < compacted_until
        )
        compacted_until = max(
            [compacted_until, *((n + 1) * tier_size for n in stored_ids)]
        )
