"""Helpers for escaping SQL identifiers and literals, and converting SQL expressions to columns."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date) -> str:
    """Format a Python value as a SQL literal. Floats become DOUBLE and datetimes become TIMESTAMP_NTZ."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"DOUBLE('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword, for ``select`` or ``agg``: ``named_columns(loans="count(*)")``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def exact_product(left: str, right: str) -> str:
    """Multiply two counts as decimals to avoid overflow and precision loss."""
    return f"CAST({left} AS DECIMAL(18, 0)) * CAST({right} AS DECIMAL(18, 0))"


def exact_ratio(numerator: str, denominator: str) -> str:
    """Divide two counts below a trillion to 25 decimal places, enough to distinguish any two unequal ratios."""
    return (
        f"CAST({numerator} AS DECIMAL(24, 12)) / CAST({denominator} AS DECIMAL(12, 0))"
    )


def dollar_total(amount: str) -> str:
    """Aggregate amounts into an exact sum, treating nulls and empty groups as zero."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(28, 2))"
