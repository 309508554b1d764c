"""Schema audits of delivered files. Run them before the reports to find which files would lose rows, and how many."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorevigil.functions.sql import literal, named_columns
from scorevigil.sinks.publication import Publication
from scorevigil.sources.files import describe_files, with_schema_checks
from scorevigil.sources.schemas import SCHEMAS
from scorevigil.storage import Folder, new_temp_path, snapshot

UNUSABLE_FILES = "unusable_files"


def audit_deliveries(
    spark: SparkSession,
    location: str,
    needed: str,
    file_format: str = "parquet",
    output: str | None = None,
) -> DataFrame:
    """Validate every file under a location against the ``needed`` DDL schema, such as "id bigint, note string".

    A file is unusable if a required column is missing or has the wrong type. Extra columns, column order and case are
    ignored. An unreadable file is reported as missing all columns and contributes no rows. Bad files never abort the
    audit.

    Publishes ``unusable_files`` with their schema errors to ``output``. Returns one row per ``folder`` containing
    files: ``file_count``, ``row_count``, ``unusable_files``, ``unusable_rows``, and the ``missing_columns`` and
    ``mistyped_columns`` across its files as sorted, comma-separated lists (null if there are none).
    """
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(needed)
    }
    files = with_schema_checks(
        describe_files(spark, location, file_format), expected_types
    )
    return _aggregate_findings(
        files, "folder", output, {"location": location, "needed": needed}
    )


def audit_tables(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    output: str | None = None,
) -> DataFrame:
    """Validate every file of each source table in a folder against the table's full declared schema.

    Output matches ``audit_deliveries``, but with one row per ``table_name`` that has files.
    """
    source = Folder(spark, str(folder))
    table_checks = [
        with_schema_checks(
            describe_files(spark, source / f"{table}.{file_format}", file_format),
            schema,
        ).selectExpr(f"{literal(table)} AS table_name", "*")
        for table, schema in SCHEMAS.items()
        if source.has(f"{table}.{file_format}")
    ]
    if not table_checks:
        raise FileNotFoundError(
            f"{folder} holds no source table in {file_format} files"
        )
    return _aggregate_findings(
        reduce(DataFrame.union, table_checks),
        "table_name",
        output,
        {"location": source.path},
    )


def _aggregate_findings(
    files: DataFrame, group_key: str, output: str | None, metadata: dict
) -> DataFrame:
    spark, files = files.sparkSession, snapshot(files)
    unusable = files.filter("NOT usable").drop("usable")
    Publication(spark, output or new_temp_path(spark, "audit")).publish(
        {UNUSABLE_FILES: unusable}, metadata
    )

    def concat_distinct(array_column: str) -> str:
        return f"nullif(array_join(sort_array(array_distinct(flatten(collect_set({array_column})))), ','), '')"

    return files.groupBy(group_key).agg(
        *named_columns(
            file_count="count(*)",
            row_count="coalesce(sum(row_count), 0)",
            unusable_files="count_if(NOT usable)",
            unusable_rows="coalesce(sum(IF(usable, 0, row_count)), 0)",
            missing_columns=concat_distinct("missing"),
            mistyped_columns=concat_distinct("mistyped"),
        )
    )
