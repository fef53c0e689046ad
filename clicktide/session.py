"""SparkSession helpers and the library's configuration settings."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHUNK_ROWS_KEY = "spark.clicktide.pieceRows"
TASK_ROWS_KEY = "spark.clicktide.taskRows"
BROADCAST_BYTES_KEY = "spark.clicktide.broadcastBytes"
REPLAY_DELIVERIES_KEY = "spark.clicktide.replayDeliveries"

_DEFAULTS = {
    CHUNK_ROWS_KEY: 50_000,
    TASK_ROWS_KEY: 500_000,
    BROADCAST_BYTES_KEY: 32 * 1024 * 1024,
    REPLAY_DELIVERIES_KEY: 1,
}

# Use several chunks per shuffle partition to limit skew when two chunks hash to the same task.
_CHUNKS_PER_PARTITION = 4

# The shuffle block count grows quadratically with the task count, so this cap is exceeded only
# if the session is configured with more shuffle partitions.
_MAX_TASKS = 8_000


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Estimate the task count needed to meet the ``TASK_ROWS_KEY`` rows-per-task target."""
    required_tasks = max(math.ceil(num_rows / get_setting(spark, TASK_ROWS_KEY)), 1)
    return min(required_tasks, max(_MAX_TASKS, get_shuffle_partitions(spark)))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_max_chunks(spark: SparkSession) -> int:
    """Return the maximum useful number of chunks for splitting hot keys on this cluster."""
    return _CHUNKS_PER_PARTITION * get_shuffle_partitions(spark)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, leaving the original unchanged."""
    # newSession() would lose runtime config, such as storage credentials.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that the user has not already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
