"""Strict parsers for numeric and timestamp strings. Malformed input returns null."""

from __future__ import annotations

from scorevigil.functions.sql import literal

# Accepted formats. Spark's casts alone would also accept padding, "1d", hexadecimal and partial dates.
NUMBER_PATTERN = r"[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?|NaN"
AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}"
)
# Export formats for the source tables' non-string types. Fractional seconds are optional in exports.
_PATTERNS_BY_TYPE = {
    "bigint": r"[+-]?[0-9]++",
    "int": r"[+-]?[0-9]++",
    "boolean": "(?i:true|false)",
    "decimal(18,2)": AMOUNT_PATTERN,
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"try_cast(regexp_substr({text}, {anchored_pattern}) AS {sql_type})"


def parse_as(text: str, sql_type: str) -> str:
    """Parse a string as ``sql_type``, which can be any type used in the source schemas."""
    return (
        text
        if sql_type == "string"
        else _cast_if_matches(text, _PATTERNS_BY_TYPE[sql_type], sql_type)
    )


def parse_number(text: str) -> str:
    """Parse a double from decimal notation, scientific notation or ``NaN``."""
    return _cast_if_matches(text, NUMBER_PATTERN, "DOUBLE")


def parse_amount(text: str) -> str:
    """Parse a dollar amount with at most two decimal places."""
    return _cast_if_matches(text, AMOUNT_PATTERN, "DECIMAL(18, 2)")


def parse_timestamp(text: str) -> str:
    """Parse a valid timestamp formatted like ``2019-03-04 10:15:30.250``."""
    return _cast_if_matches(text, TIMESTAMP_PATTERN, "TIMESTAMP_NTZ")
