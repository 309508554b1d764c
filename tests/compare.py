"""Helpers for inspecting Spark results and comparing them with DuckDB results from the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from scorevigil.crosscheck import expand_includes
from scorevigil.sources.schemas import SCHEMAS


def query_duckdb(folder: str | Path, sql: str) -> pa.Table:
    """Run a SQL statement against the tables in a directory, expanding any ``$name`` includes."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return conn.sql(expand_includes(sql)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float error from summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"{actual.column_names}: {found} != {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
