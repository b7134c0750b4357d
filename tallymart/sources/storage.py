"""Path utilities for Hadoop-compatible file systems, and scratch directories shared by all executors."""

import atexit
import os
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

DATA_DIR_ENV_VAR = "TALLYMART_DATA_DIR"
DEFAULT_DATA_DIR = "data"
CHECKPOINT_SETTING = "spark.checkpoint.dir"

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES_PER_TASK = 64
_UNSORTED_WRITES = Counter()
_UNSORTED_WRITES_LOCK = Lock()


def child(location: str, *names: str) -> str:
    """Join path segments onto a base location."""
    return "/".join([str(location).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names in sorted order, excluding hidden ones that start with '_' or '.'."""
    file_system, path = resolve_hadoop_path(spark, folder)
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


class FolderStats(NamedTuple):
    bytes: int = 0
    files: int = 0


def get_folder_stats(spark: SparkSession, folder: str) -> FolderStats:
    """Return the total size and file count under a directory, or zeros if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return FolderStats()
    summary = file_system.getContentSummary(path)
    return FolderStats(summary.getLength(), summary.getFileCount())


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise FileExistsError if `folder` has non-hidden entries other than part files and partition directories."""
    names = entries(spark, folder) if exists(spark, folder) else []
    if unexpected := [
        name for name in names if not name.startswith("part-") and "=" not in name
    ]:
        raise FileExistsError(
            f"'{folder}' is not an earlier output, as it holds '{unexpected[0]}'. Choose another place."
        )


def resolve_data_dir(spark: SparkSession, data_dir: str | None = None) -> str:
    """Resolve the data directory from `data_dir`, $TALLYMART_DATA_DIR or ./data, in that order. It must exist."""
    location = str(data_dir or os.environ.get(DATA_DIR_ENV_VAR) or DEFAULT_DATA_DIR)
    if not exists(spark, location):
        raise FileNotFoundError(
            f"There is no data at '{location}'. Pass the data location or set {DATA_DIR_ENV_VAR}."
        )
    return location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    The setting is required except in local mode, which falls back to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="tallymart-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, used as a job's default output location."""
    return child(get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory for intermediate tables and delete it on exit."""
    folder = new_scratch_path(spark, "scratch")
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist a DataFrame for reuse across several writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, so partitioned writes keep a file open per partition instead of sorting.

    A task that exceeds MAX_OPEN_FILES_PER_TASK partitions falls back to sorting its remaining rows. This context
    manager is thread-safe and does not override a limit already configured on the session.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _UNSORTED_WRITES_LOCK:
        if (
            owns_setting := session_id in _UNSORTED_WRITES
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES_PER_TASK)
            _UNSORTED_WRITES[session_id] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _UNSORTED_WRITES_LOCK:
                _UNSORTED_WRITES[session_id] -= 1
                if not _UNSORTED_WRITES[session_id]:
                    del _UNSORTED_WRITES[session_id]
                    spark.conf.unset(OPEN_FILES_SETTING)


def materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table under `folder` and read it back.

    This truncates lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    path = child(folder, uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
