"""Hadoop file system helpers and temporary storage in the shared checkpoint folder.

Only names, sizes and small JSON metadata files go through the driver; Spark jobs move the data.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from clicktide.session import is_local, unless_set

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
STAGING_PREFIX = "_draft-"

# Applied while writing an intermediate table, unless the user has set them.
_STAGE_SETTINGS = {
    # Otherwise unused shuffle files remain on disk until garbage collection triggers cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches sent to Python are held off-heap in multiple copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_hadoop_class(spark, "FileUtil").stat2Paths(fs.listStatus(hadoop_path))
    if not paths:
        return []
    # Fetch all paths as one string, "{path,path}", to avoid two Py4J calls per entry.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    parent = paths[0].toString().rpartition("/")[0]
    return f",{listing[1:-1]}".split(f",{parent}/")[1:]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_hadoop_class(spark, "Path")(source), target_path):
        raise OSError(f"could not move {source} to {target}")


def copy_metadata_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a metadata folder, such as a stream's offset log. Not intended for data files."""
    _get_hadoop_class(spark, "FileUtil").copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``target`` if the block succeeds.

    Readers never see a partially written ``target``. Like Spark's own streaming
    checkpoints, this requires a file system with atomic rename.
    """
    staging_path = f"{target.rstrip('/').rpartition('/')[0] or '.'}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    yield staging_path
    move(spark, staging_path, target)


def write_json(spark: SparkSession, path: str, note: dict) -> None:
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(note).encode())
        finally:
            stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    folder = f"{_shared_folder(spark)}/clicktide-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder in shared storage that is deleted when the block exits."""
    folder = create_temp_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, purpose: str = "table", reader: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, in the ``reader`` session if given.

    This truncates the lineage in a way that survives executor loss, and lets later scans
    benefit from column pruning.
    """
    return _write_and_read_back(
        rows, create_temp_folder(rows.sparkSession, purpose), reader
    )


def _write_and_read_back(
    rows: DataFrame, folder: str, reader: SparkSession | None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return (
        (reader or rows.sparkSession).read.schema(rows.schema).parquet(f"{folder}/rows")
    )


class Stages:
    """Context manager that stores a computation's intermediate tables and deletes them on exit.

    Any result that must outlive the block has to be written with ``materialize`` inside it.
    """

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folders: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> "Stages":
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
        """Like ``materialize``, but also clean up the DataFrame's upstream shuffle files."""
        spark = rows.sparkSession
        with ExitStack() as cleanup, unless_set(spark, _STAGE_SETTINGS):
            folder = cleanup.enter_context(temporary_folder(spark, self._purpose))
            materialized = _write_and_read_back(rows, folder, reader)
            self._folders[materialized] = cleanup.pop_all()
        return materialized

    def release(self, *tables: DataFrame) -> None:
        """Delete stored tables that are no longer needed. Untracked DataFrames are ignored."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).close()
