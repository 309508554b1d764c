"""Helpers for storing intermediate results on shared storage that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A cluster must name one. A session on a single machine that has none gets a temporary folder,
    which is removed when the process ends.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="scorevigil-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for intermediate data or a job with no output location.

    Paths are grouped in one directory per Spark application, so a retention policy can expire them after it ends.
    """
    return f"{get_shared_folder(spark)}/scorevigil-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def snapshot(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so all downstream uses see the same data."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not checkpoint_dir or urlparse(folder).path not in checkpoint_dir:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table in the shared directory and read it back.

    Unlike a checkpoint, a table gives the planner accurate size statistics, so Spark can broadcast it when it is
    under the broadcast threshold and avoid shuffling the other side of a join. The table outlives the session.
    """
    path = new_temp_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Folder:
    """Lists a directory and manages small marker files in it, on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at this relative path."""
        return self._files.exists(self._hadoop_path(self / name))

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.has(""):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path(self.path))
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files at or below this relative path."""
        return self._files.getContentSummary(self._hadoop_path(self / name)).getLength()

    def write_text(self, name: str, text: str = "") -> None:
        """Create or overwrite a marker file."""
        stream = self._files.create(self._hadoop_path(self / name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def commit_text(self, name: str, text: str) -> None:
        """Create a new file atomically by renaming a temporary file, so readers never see a partial write."""
        temp_name = f".{name}.draft"
        self.write_text(temp_name, text)
        if not self._files.rename(
            self._hadoop_path(self / temp_name), self._hadoop_path(self / name)
        ):
            raise OSError(f"could not commit {self / name}")

    def read_text(self, name: str) -> str:
        """Return the contents of a marker file."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
