"""A reader for CSV files with one record per line that isolates malformed lines.

Files are read as text, so large files remain splittable and an unclosed quote affects only its own line. Spark's
built-in CSV reader cannot do both, does not report why a record is malformed, and treats empty strings as
nulls.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from scorevigil.functions.sql import literal, named_columns, quoted
from scorevigil.functions.text import parse_as
from scorevigil.storage import store

# A field ends at the next unquoted comma. It is well formed if it is fully quoted or contains no quotes.
_CSV_FIELD_PATTERN = literal(r'\G((?:[^,"]++|"[^"]*+")*+),')
_VALID_LINE_PATTERN = literal(r'\A(?:(?:"(?:[^"]++|"")*+"|[^,"]*+),)*+\z')

log = logging.getLogger(__name__)


class MalformedLinesError(ValueError):
    """Raised when the number of malformed lines exceeds the allowed limit."""


def read_records(
    spark: SparkSession, location: str, columns: Mapping[str, str]
) -> DataFrame:
    """Parse each data line of the UTF-8 files under a location. ``columns`` maps names to types, in file order.

    Quotes inside a quoted field are escaped by doubling. An empty field is null, ``""`` is an empty string, and
    whitespace and backslashes are preserved. Unparseable values become null. Every row includes its ``source_file``.
    Rejected rows also include the ``raw_line`` and the first applicable ``reject_reason``:

    * ``no_header``: the file has no header with the expected columns in order, so no field can be trusted.
    * ``open_quote``: the line has an unclosed quote.
    * ``field_count``: the line has too few or too many fields.
    * ``bad_value``: an unparseable number or timestamp, a quote inside an unquoted field, or invalid UTF-8.

    Lines are parsed once and materialized as a table in the shared folder.
    """
    lines_df = spark.read.text(location, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "value AS line",
        # Wrap the split in a generator so it is evaluated once per line rather than once per field.
        f"explode(array(regexp_extract_all(value || ',', {_CSV_FIELD_PATTERN}))) AS fields",
    )
    raw_columns = [f"text{index}" for index in range(len(columns))]
    fields_df = lines_df.selectExpr(
        "*",
        *(
            f"{_unquote_expr(f'get(fields, {index})')} AS {raw_column}"
            for index, raw_column in enumerate(raw_columns)
        ),
    )
    parse_exprs = [
        f"{parse_as(raw_column, sql_type)} AS {quoted(name)}"
        for raw_column, (name, sql_type) in zip(raw_columns, columns.items())
    ]
    parse_error_exprs = [
        f"{raw_column} IS NOT NULL AND record.{quoted(name)} IS NULL"
        for raw_column, name in zip(raw_columns, columns)
    ]
    reason_expr = f"""
        CASE WHEN (octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1 THEN 'open_quote'
             WHEN size(fields) <> {len(columns)} THEN 'field_count'
             WHEN {" AND ".join(f"lower({raw_column}) = {literal(name.lower())}" for raw_column, name in zip(raw_columns, columns))}
             THEN 'header'
             WHEN {" OR ".join(parse_error_exprs)} OR NOT is_valid_utf8(line) OR NOT (line || ',') RLIKE {_VALID_LINE_PATTERN}
             THEN 'bad_value'
        END"""
    parsed_df = fields_df.selectExpr(
        "*", f"struct({', '.join(parse_exprs)}) AS record"
    ).selectExpr("*", f"{reason_expr} AS reason")
    parsed_df = store(
        parsed_df.select("file", "line", "record", "reason"), "delimited-lines"
    )

    missing_header_df = (
        parsed_df.groupBy("file")
        .agg(*named_columns(headless="NOT bool_or(reason <=> 'header')"))
        .filter("headless")
    )
    if not missing_header_df.isEmpty():
        parsed_df = parsed_df.join(
            store(missing_header_df, "headless-files"), "file", "left"
        )
        parsed_df = parsed_df.withColumn(
            "reason", expr("IF(headless, 'no_header', reason)")
        )
    return parsed_df.filter("NOT reason <=> 'header'").selectExpr(
        "record.*",
        "reason AS reject_reason",
        "IF(reason IS NULL, NULL, line) AS raw_line",
        "file AS source_file",
    )


def read_valid_records(
    spark: SparkSession,
    location: str,
    column_types: Mapping[str, str],
    max_rejected: int,
) -> DataFrame:
    """Return valid records, taking column names from a file header. Columns not in ``column_types`` are strings.

    Rejected lines are counted by reason and logged. Raises ``MalformedLinesError`` if they exceed ``max_rejected``.
    """
    header_rows = (
        spark.read.text(location, recursiveFileLookup=True)
        .filter("_metadata.file_block_start = 0")
        .take(1)
    )
    column_names = next(
        csv.reader(row.value.lower() for row in header_rows), column_types
    )
    records_df = read_records(
        spark,
        location,
        {name: column_types.get(name, "string") for name in column_names},
    )
    rejected_by_reason = records_df.filter("reject_reason IS NOT NULL").groupBy(
        "reject_reason"
    )
    if reject_stats := sorted(
        rejected_by_reason.agg(
            *named_columns(lines="count(*)", file="min(source_file)")
        ).collect()
    ):
        message = "; ".join(
            f"{line_count} lines with {reason}, as in {file}"
            for reason, line_count, file in reject_stats
        )
        if sum(row.lines for row in reject_stats) > max_rejected:
            raise MalformedLinesError(message)
        log.warning("left out %s", message)
    return records_df.filter("reject_reason IS NULL").select(*map(quoted, column_names))


def _unquote_expr(field: str) -> str:
    unescaped_expr = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped_expr}, nullif({field}, ''))"""
