"""Ingest CSV exports of source tables: load valid lines into a typed table and quarantine the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorevigil.sinks.publication import Publication
from scorevigil.sources.delimited import read_records
from scorevigil.sources.schemas import SCHEMAS
from scorevigil.sources.tables import require_columns
from scorevigil.storage import new_temp_path


def load_export(
    spark: SparkSession,
    export: str,
    output: str | None = None,
    table: str = "fraud_decisions",
    columns: Sequence[str] = (),
) -> DataFrame:
    """Load a CSV export containing the given ``columns`` of a source table (default: all, in schema order).

    Publishes two tables together, replacing the previous run's output, so reruns are idempotent. ``accepted`` has the
    declared types. ``quarantine`` has each malformed line's first field (if parseable), ``reject_reason``, ``raw_line``
    and ``source_file``; see ``sources.delimited.read_records``. Malformed lines never fail the job.

    Returns one row per data line, read back from the output, with the columns and ``reject_reason``. For rejected
    lines, all data columns but the first are null.
    """
    columns = [column.lower() for column in columns or SCHEMAS[table]]
    require_columns(SCHEMAS[table], columns, table)
    records = read_records(
        spark, export, {column: SCHEMAS[table][column] for column in columns}
    )
    tables = {
        "accepted": records.filter("reject_reason IS NULL").select(*columns),
        "quarantine": records.filter("reject_reason IS NOT NULL").drop(*columns[1:]),
    }
    publication = Publication(spark, output or new_temp_path(spark, "loaded-export"))
    published_tables = publication.read(
        publication.publish(tables, {"export": export, "table": table})
    )
    rejected = published_tables["quarantine"].select(columns[0], "reject_reason")
    return published_tables["accepted"].unionByName(rejected, allowMissingColumns=True)
