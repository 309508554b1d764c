"""A common interface for reading source tables and validating them against their declared schemas."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scorevigil.functions.times import start_of_day
from scorevigil.session import run_concurrently
from scorevigil.sources.delimited import read_valid_records
from scorevigil.sources.files import (
    PARTITION_COLUMN_TYPE,
    SELF_DESCRIBING_FORMATS,
    ColumnTypeStats,
    collect_catalog_column_types,
    collect_file_column_types,
)
from scorevigil.sources.schemas import AS_OF_COLUMNS, SCHEMAS, declared_schema

FILE_FORMATS = (*SELF_DESCRIBING_FORMATS, "csv")
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


class MistypedColumnError(ValueError):
    """Raised when a file stores a required column in a type that cannot be safely upcast to the declared type."""


class SourcePartition(NamedTuple):
    """All rows for a subset of applications, keyed by table. If ``colocated``, the tables share the same bucketing."""

    frames: Mapping[str, DataFrame]
    colocated: bool = False


def require_columns(
    available: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise ``MissingColumnError`` listing any required columns that are missing."""
    available_names = {column.lower() for column in available}
    missing = [column for column in required if column.lower() not in available_names]
    if missing:
        raise MissingColumnError(f"{input_name} has no column {', '.join(missing)}")


def conform_to_schema(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and cast them to their declared types, so timestamps and amounts may arrive as strings."""
    require_columns(df.columns, columns, table)
    return df.selectExpr(
        *(
            f"CAST({column} AS {SCHEMAS[table][column]}) AS {column}"
            for column in columns
        )
    )


class Tables:
    """Reads columns from source tables, regardless of where they are stored.

    Only the requested columns must exist. A missing column is reported when the table is
    opened, before any rows are read or written.
    """

    def __init__(
        self, spark: SparkSession, reader: Callable[[str, Sequence[str]], DataFrame]
    ):
        self.spark = spark
        self._reader = reader

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Tables:
        """Read tables from ``<folder>/<table>.<file_format>``, each a single file or a directory of files.

        Every Parquet or ORC file is validated for the required columns and types when its table is opened. A CSV file
        whose header differs from the others in those columns fails the first job that reads it.
        """
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"unknown source format {file_format!r}; choose from {', '.join(FILE_FORMATS)}"
            )

        def read(table: str, columns: Sequence[str]) -> DataFrame:
            path = f"{folder.rstrip('/')}/{table}.{file_format}"
            if file_format == "csv":
                df = spark.read.csv(
                    path, header=True, escape='"', multiLine=True, enforceSchema=False
                )
                return conform_to_schema(df, table, columns)
            # Let Spark list the files before validating, so a file added between the two steps cannot be read unvalidated.
            df = (
                spark.read.schema(declared_schema(table, columns))
                .load(path, file_format)
                .selectExpr(*columns)
            )
            _validate_stored_types(
                table,
                SCHEMAS[table],
                collect_file_column_types(spark, path, file_format, list(columns)),
            )
            return df

        return cls(spark, read)

    @classmethod
    def in_exports(
        cls, spark: SparkSession, folder: str, max_rejected: int = 0
    ) -> Tables:
        """Read tables from ``<folder>/<table>.csv`` with one record per line, which makes large files splittable.

        Each table is parsed once, when first opened. Parsing fails if more than ``max_rejected`` lines are malformed.
        """

        @cache
        def parse_table(table: str) -> DataFrame:
            return read_valid_records(
                spark, f"{folder.rstrip('/')}/{table}.csv", SCHEMAS[table], max_rejected
            )

        return cls(
            spark,
            lambda table, columns: conform_to_schema(
                parse_table(table), table, columns
            ),
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str | None = None) -> Tables:
        """Read tables or views from a catalog namespace, defaulting to the session's current one.

        The catalog does not enforce its schema on data files, so every file of a Parquet or ORC table is validated
        against the catalog's types for the required columns. For views and other formats, the catalog schema is trusted.
        """
        prefix = f"{namespace}." if namespace else ""

        def read(table: str, columns: Sequence[str]) -> DataFrame:
            catalog_df = spark.table(prefix + table)
            df = conform_to_schema(catalog_df, table, columns)
            catalog_types = {name.lower(): dtype for name, dtype in catalog_df.dtypes}
            _validate_stored_types(
                table,
                catalog_types,
                collect_catalog_column_types(spark, prefix + table, list(columns)),
            )
            return df

        return cls(spark, read)

    @classmethod
    def of_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        """Wrap existing DataFrames, keyed by table name."""
        return cls(
            spark,
            lambda table, columns: conform_to_schema(frames[table], table, columns),
        )

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, defaulting to all declared columns."""
        return self._reader(table, list(dict.fromkeys(columns or SCHEMAS[table])))

    def read_all(
        self, *projections: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Open tables concurrently, each with the columns listed in ``projections``, or all if none are listed."""
        columns: dict[str, list[str]] = {}
        for projection in projections:
            for table, names in projection.items():
                columns.setdefault(table, []).extend(names)
        return dict(
            zip(
                columns,
                run_concurrently(
                    self.spark, lambda table: self.read(table, *columns[table]), columns
                ),
            )
        )

    def by_application(self, frames: Mapping[str, DataFrame]) -> list[SourcePartition]:
        """Split tables read from this source by their storage layout. Joins on application never cross partitions."""
        return [SourcePartition(frames)]

    def known_before(self, day: date) -> Tables:
        """Return a point-in-time view as of the start of ``day``. Rows with a null as-of timestamp are excluded."""

        def read(table: str, columns: Sequence[str]) -> DataFrame:
            if table not in AS_OF_COLUMNS:
                return self.read(table, *columns)
            as_of_column = AS_OF_COLUMNS[table]
            return (
                self.read(table, *columns, as_of_column)
                .filter(f"{as_of_column} < {start_of_day(day)}")
                .selectExpr(*columns)
            )

        return Tables(self.spark, read)

    def replacing(self, **frames: DataFrame) -> Tables:
        """Return a view of this source with the named tables overridden by the given DataFrames."""
        overrides = Tables.of_frames(self.spark, frames)
        return Tables(
            self.spark,
            lambda table, columns: (overrides if table in frames else self).read(
                table, *columns
            ),
        )


def _validate_stored_types(
    table: str, declared_types: Mapping[str, str], type_stats: Sequence[ColumnTypeStats]
) -> None:
    """Raise on missing or mistyped columns, reporting the affected file count and an example file for each."""
    mismatches = [
        stats
        for stats in type_stats
        if not _can_upcast(stats.sql_type, declared_types[stats.column])
    ]
    messages = sorted(
        f"{table} has {f'{column} as {sql_type}' if sql_type else f'no column {column}'} in {file_count} of its files, "
        f"such as {example_file}"
        for column, sql_type, file_count, example_file in mismatches
    )
    if mismatches:
        error_class = (
            MistypedColumnError
            if all(stats.sql_type for stats in mismatches)
            else MissingColumnError
        )
        raise error_class("; ".join(messages))


def _can_upcast(stored_type: str | None, declared_type: str) -> bool:
    """Return whether ``stored_type`` can be cast to ``declared_type`` without loss."""
    if stored_type in _INTEGER_TYPES and declared_type in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(stored_type) <= _INTEGER_TYPES.index(declared_type)
    if decimal_match := re.fullmatch(
        r"decimal\((\d+),(\d+)\)" * 2, f"{stored_type}{declared_type}"
    ):
        precision, scale, declared_precision, declared_scale = map(
            int, decimal_match.groups()
        )
        return (
            scale <= declared_scale
            and precision - scale <= declared_precision - declared_scale
        )
    return stored_type in (declared_type, PARTITION_COLUMN_TYPE) or (
        stored_type,
        declared_type,
    ) == ("timestamp", "timestamp_ntz")


Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve ``source`` to ``Tables``, treating a path as a directory of Parquet tables."""
    return (
        source
        if isinstance(source, Tables)
        else Tables.in_folder(spark, os.fspath(source))
    )
