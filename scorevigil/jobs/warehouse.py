"""Load sources into catalog tables bucketed by application, shuffling once so downstream reports do not have to."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from scorevigil.config import DEFAULTS, Settings
from scorevigil.functions.sql import literal, quoted
from scorevigil.plans.scoring import scored_table
from scorevigil.session import run_concurrently, get_shuffle_partitions
from scorevigil.sinks.catalog import namespace_folder, own_tables
from scorevigil.sources.buckets import (
    APPLICATION_KEYS,
    BUCKETED,
    CROWDED,
    BucketedTables,
)
from scorevigil.sources.schemas import SCHEMAS
from scorevigil.sources.tables import Source, open_tables
from scorevigil.storage import new_temp_path, store

# Table comment that identifies tables created by previous loads.
SOURCE_COMMENT = "A copy of a source table, replaced by every load of scorevigil."
MIN_HOT_KEY_ROWS = 1000


def bucket_sources(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    buckets: int | None = None,
) -> BucketedTables:
    """Copy the source tables into the ``output`` namespace, co-bucketing those that join on application.

    ``buckets`` defaults to the number of shuffle partitions. Skewed applications (over half an average bucket's rows)
    go to separate tables. All tables are staged before any existing table is replaced, and no files are deleted.
    To recover from an interrupted load, rerun it. If ``output`` is omitted, a namespace is created in the shared
    temporary directory.
    """
    buckets = buckets or get_shuffle_partitions(spark)
    load_id = uuid.uuid4().hex[:12]
    frames = open_tables(spark, source).read_all({table: [] for table in SCHEMAS})
    namespace = output or f"sources_{load_id}"
    if not output:
        spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION {literal(new_temp_path(spark, 'warehouse'))}"
        )

    hot_keys = _find_skewed_applications(frames, buckets)
    tables = {
        table: (df, "") for table, df in frames.items() if table not in APPLICATION_KEYS
    }
    for table, key in APPLICATION_KEYS.items():
        join_args = broadcast(hot_keys), expr(f"{key} <=> application")
        bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
        tables[f"{table}_{BUCKETED}"] = (
            frames[table].join(*join_args, "left_anti").repartition(buckets, key),
            bucket_spec,
        )
        tables[f"{table}_{CROWDED}"] = frames[table].join(*join_args, "left_semi"), ""
    existing_tables = own_tables(spark, namespace, tables, SOURCE_COMMENT)
    load_dir = f"{namespace_folder(spark, namespace)}/source-loads/{load_id}"

    def write_staging_table(name: str) -> None:
        df, bucket_spec = tables[name]
        ddl = f"CREATE TABLE {namespace}.{name}_{load_id} USING parquet {bucket_spec} COMMENT {literal(SOURCE_COMMENT)}"
        spark.sql(
            ddl + " LOCATION {folder} AS SELECT * FROM {rows}",
            folder=f"{load_dir}/{name}",
            rows=df,
        )

    run_concurrently(spark, write_staging_table, tables)
    for name in existing_tables:
        spark.sql(f"DROP TABLE {namespace}.{quoted(name)}")
    for name in tables:
        spark.sql(
            f"ALTER TABLE {namespace}.{name}_{load_id} RENAME TO {namespace}.{name}"
        )
    return BucketedTables(spark, namespace)


def bucketed_scored_table(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the sources into bucketed tables in a new namespace and build the scored table from them."""
    return scored_table(spark, bucket_sources(spark, source), settings)


def _find_skewed_applications(
    frames: Mapping[str, DataFrame], buckets: int
) -> DataFrame:
    """Return ``application`` keys that are null or exceed half an average bucket's rows (at most two per bucket)."""
    keys = (
        frames[table].selectExpr(f"{key} AS application")
        for table, key in APPLICATION_KEYS.items()
    )
    keys = reduce(DataFrame.union, keys)
    threshold = max(keys.count() // (2 * buckets) + 1, MIN_HOT_KEY_ROWS)
    hot_keys = (
        keys.groupBy("application")
        .count()
        .filter(f"application IS NULL OR count > {threshold}")
    )
    return store(hot_keys.select("application"), "crowded-applications")
