"""Inspect the physical schema of each file in a table by reading footers on the executors.

Spark takes a table's schema from one file or from the caller, and reads columns missing from other files as nulls. ORC
also coerces mismatched types on a best-effort basis. Both can silently drop rows from joins and filters.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.orc
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from scorevigil.functions.sql import literal, named_columns
from scorevigil.locations import get_file_system, resolve_path

SELF_DESCRIBING_FORMATS = ("parquet", "orc")
# Placeholder type for Hive-style partition columns, such as ``month=2019-03-01``. It matches any declared type.
PARTITION_COLUMN_TYPE = "folder name"

_TASKS_PER_CORE = 4
_MAX_CONCURRENT_FOOTER_READS = 16
_FILE_METADATA_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "folder": pa.string(),
        "row_count": pa.int64(),
        "columns": pa.map_(pa.string(), pa.string()),
        "damage": pa.string(),
    }
)


class ColumnTypeStats(NamedTuple):
    """The number of ``files`` storing a column as ``sql_type`` (None if it is missing), with one ``example`` file."""

    column: str
    sql_type: str | None
    files: int
    example: str


def describe_files(spark: SparkSession, location: str, file_format: str) -> DataFrame:
    """Return one metadata row per file at or under a location, skipping hidden and empty files as Spark does.

    Each row has the ``path``, the ``folder`` relative to the location, the ``row_count``, and ``columns``: a map from
    lowercase names to Spark SQL types. Unreadable files have no columns and report the error in ``damage``.

    Tasks fetch only the footers. If PyArrow cannot access the file system, Spark loads the entire files instead.
    """
    if file_format not in SELF_DESCRIBING_FORMATS:
        raise ValueError(
            f"{file_format!r} files have no schema; choose from {', '.join(SELF_DESCRIBING_FORMATS)}"
        )
    root = resolve_path(spark, location)
    files_df = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    if _get_file_info(root):
        files_df = files_df.select("path").coalesce(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    else:
        files_df = files_df.select("path", "content")
    return _read_file_metadata(files_df, root, file_format)


def with_schema_checks(
    metadata_df: DataFrame, required_columns: Mapping[str, str]
) -> DataFrame:
    """Check each file against ``required_columns`` (name to type), adding ``missing``, ``mistyped`` and ``usable``."""
    map_entries = ", ".join(
        f"{literal(name.lower())}, {literal(sql_type)}"
        for name, sql_type in sorted(required_columns.items())
    )
    partition_type = literal(PARTITION_COLUMN_TYPE)
    return metadata_df.selectExpr(
        "*",
        f"map_keys(map_filter(map({map_entries}), (name, type) -> columns[name] IS NULL)) AS missing",
        f"map_keys(map_filter(map({map_entries}), (name, type) -> columns[name] NOT IN (type, {partition_type}))) AS mistyped",
    ).selectExpr("*", "size(missing) + size(mistyped) = 0 AS usable")


def collect_file_column_types(
    spark: SparkSession, location: str, file_format: str, columns: list[str]
) -> list[ColumnTypeStats]:
    """Return the stored types of ``columns``. Collects one row per column and type rather than one per file."""
    root = resolve_path(spark, location)
    if (file_info := _get_file_info(root)) and file_info.is_file:
        metadata = _describe_file(root, file_format, root)
        example = ": ".join(filter(None, [root, metadata["damage"]]))
        return [
            ColumnTypeStats(column, metadata["columns"].get(column), 1, example)
            for column in columns
        ]
    return _count_column_types(describe_files(spark, root, file_format), columns)


def collect_catalog_column_types(
    spark: SparkSession, table: str, columns: list[str]
) -> list[ColumnTypeStats]:
    """Like ``collect_file_column_types``, for a Parquet or ORC catalog table's input files in any partition location.

    Partition columns come from the catalog and are excluded. Returns an empty list for views and other formats.
    """
    details = {
        name: value
        for name, value, _ in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    file_format = details.get("Provider", "").lower()
    if file_format not in SELF_DESCRIBING_FORMATS:
        return []
    partition_columns = {
        column.name.lower()
        for column in spark.catalog.listColumns(table)
        if column.isPartition
    }
    columns = [column for column in columns if column not in partition_columns]
    # Spark already keeps this file list on the driver to plan the scan.
    paths = [unquote(path) for path in spark.table(table).inputFiles()]
    if not (paths and columns):
        return []
    if _get_file_info(paths[0]):
        num_partitions = min(
            len(paths) // _MAX_CONCURRENT_FOOTER_READS + 1,
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        files_df = spark.createDataFrame(pa.table({"path": paths})).repartition(
            num_partitions
        )
    else:
        files_df = spark.read.load(paths, "binaryFile").select("path", "content")
    return _count_column_types(
        _read_file_metadata(files_df, None, file_format), columns
    )


def _read_file_metadata(
    files_df: DataFrame, root: str | None, file_format: str
) -> DataFrame:
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
            for batch in batches:
                metadata_rows = pool.map(
                    partial(_describe_file, root, file_format),
                    *batch.to_pydict().values(),
                )
                yield pa.RecordBatch.from_pylist(
                    list(metadata_rows), _FILE_METADATA_SCHEMA
                )

    return files_df.mapInArrow(read_footers, from_arrow_schema(_FILE_METADATA_SCHEMA))


def _count_column_types(
    metadata_df: DataFrame, columns: list[str]
) -> list[ColumnTypeStats]:
    explode_expr = f"explode(array({', '.join(map(literal, columns))})) AS name"
    column_types_df = metadata_df.selectExpr("*", explode_expr).selectExpr(
        "*", "columns[name] AS type"
    )
    counts_df = column_types_df.groupBy("name", "type").agg(
        *named_columns(files="count(*)", example="min(concat_ws(': ', path, damage))")
    )
    return [ColumnTypeStats(*row) for row in counts_df.collect()]


def _get_file_info(location: str) -> pa.fs.FileInfo | None:
    """Return the ``FileInfo`` for a location, or None if PyArrow cannot access its file system."""
    try:
        file_system, path = get_file_system(location)
        return file_system.get_file_info(path)
    except (pa.ArrowException, OSError):
        return None


def _describe_file(
    root: str | None, file_format: str, path: str, content: bytes | None = None
) -> dict:
    folders = path.split("/")[root.count("/") + 1 : -1] if root else []
    metadata = {
        "path": path,
        "folder": "/".join(folders),
        "row_count": None,
        "columns": {},
        "damage": None,
    }
    if content is None:
        file_system, fs_path = get_file_system(path)
    with (
        file_system.open_input_file(fs_path)
        if content is None
        else pa.BufferReader(content)
    ) as stream:
        try:
            metadata["row_count"], column_types = (
                _read_parquet_footer(stream)
                if file_format == "parquet"
                else _read_orc_footer(stream)
            )
        except (pa.ArrowException, OSError) as error:
            return metadata | {"damage": str(error)}
    column_types |= {
        folder.split("=")[0]: PARTITION_COLUMN_TYPE
        for folder in folders
        if "=" in folder
    }
    return metadata | {
        "columns": {
            column.lower(): sql_type for column, sql_type in column_types.items()
        }
    }


def _read_parquet_footer(stream: pa.NativeFile) -> tuple[int, dict[str, str]]:
    parquet_file = pyarrow.parquet.ParquetFile(stream)
    # Legacy INT96 timestamps map to TIMESTAMP, even though their Arrow type has no time zone.
    int96_columns = {
        column.path for column in parquet_file.schema if column.physical_type == "INT96"
    }
    column_types = {
        field.name: _to_sql_type(field.type) for field in parquet_file.schema_arrow
    }
    return parquet_file.metadata.num_rows, column_types | dict.fromkeys(
        int96_columns & column_types.keys(), "timestamp"
    )


def _read_orc_footer(stream: pa.NativeFile) -> tuple[int, dict[str, str]]:
    orc_file = pyarrow.orc.ORCFile(stream)
    column_types = {}
    for field in orc_file.schema:
        # Spark reads native ORC timestamps as TIMESTAMP. It writes TIMESTAMP_NTZ as integers tagged with this metadata.
        catalyst_type = (
            (field.metadata or {}).get(b"spark.sql.catalyst.type", b"").decode()
        )
        if catalyst_type == "timestamp_ntz" or pa.types.is_timestamp(field.type):
            column_types[field.name] = catalyst_type or "timestamp"
        else:
            column_types[field.name] = _to_sql_type(field.type)
    return orc_file.nrows, column_types


def _to_sql_type(arrow_type: pa.DataType) -> str:
    """Return the Spark SQL type name, falling back to the Arrow name for types Spark cannot read."""
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
        return str(arrow_type)
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except TypeError:
        return str(arrow_type)
