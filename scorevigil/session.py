"""SparkSession configuration for this library's jobs, and related helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled rows are narrow but expensive to process, so even small partitions benefit from a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reports share most of their generated code, but the codegen cache holds only 100 entries by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Artifact isolation would recompile that code for every stream and session.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Compressed bytes read per task under ``small_tasks``. The data expands about 10x in a sort or hash table.
FILE_BYTES_PER_TASK = 16 << 20
SHUFFLE_BYTES_PER_TASK = 8 << 20

_TABLE_SCAN_NODES = ("LogicalRelation", "HiveTableRelation", "DataSourceV2ScanRelation")
_MAX_THREADS = 8
_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``; ``options`` override the recommended config."""
    builder = SparkSession.builder.appName("scorevigil").config(
        map={**RECOMMENDED_CONFIG, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes and scale the shuffle partition count with the input size of ``rows``.

    Using ``repartition`` instead would defeat partial aggregation and skew join optimization, so this changes the
    session config, which also affects other threads. Settings that already give smaller tasks are kept.
    """
    spark = rows.sparkSession
    size_limits = {
        "spark.sql.files.maxPartitionBytes": FILE_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2
        * SHUFFLE_BYTES_PER_TASK,
    }
    partition_configs = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    num_partitions = max(
        get_shuffle_partitions(spark),
        -(-_estimate_input_bytes(rows) // FILE_BYTES_PER_TASK),
    )
    original_config = {
        name: spark.conf.get(name, None) for name in (*size_limits, *partition_configs)
    }
    parse_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    try:
        for name, limit in size_limits.items():
            spark.conf.set(
                name,
                (
                    min(limit, parse_bytes(original_config[name]))
                    if original_config[name]
                    else limit
                ),
            )
        for name in partition_configs:
            spark.conf.set(name, num_partitions)
        yield
    finally:
        for name, value in original_config.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the on-disk size of a DataFrame's source tables from plan statistics, without reading any rows."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    # Skip checkpoints and caches: their size is only an estimate, which after a join can be the product of both sides.
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() in _TABLE_SCAN_NODES
    )
    return sum(
        size for scan in scans if (size := scan.stats().sizeInBytes()) < default_size
    )


def run_concurrently(
    spark: SparkSession, work: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Apply ``work`` to each item in a thread pool, overlapping small Spark jobs within the caller's job group."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
    return [future.result() for future in futures]
