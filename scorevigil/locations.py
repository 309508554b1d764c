"""Resolve paths so that tasks using PyArrow directly open the same files as Spark."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, resolving the session's default file system and any mounts.

    The path need not exist yet, and may end in a glob pattern.
    """
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    hadoop_path = fs.makeQualified(hadoop_path)
    missing_segments = []
    while not hadoop_path.isRoot() and not fs.exists(hadoop_path):
        hadoop_path, missing_segments = hadoop_path.getParent(), [
            hadoop_path.getName(),
            *missing_segments,
        ]
    return "/".join(
        [fs.resolvePath(hadoop_path).toString().rstrip("/"), *missing_segments]
    )


def get_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the file system and path for a URI from ``resolve_path``. Fails if PyArrow cannot use that file system."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    )
