"""Load weekly loan extracts, parse their string timestamps and amounts, and upsert them into the loans table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from scorevigil.functions.sql import named_columns
from scorevigil.functions.text import parse_amount, parse_timestamp
from scorevigil.functions.times import bucket_start, start_of_day
from scorevigil.sinks.publication import Publication
from scorevigil.sinks.stored_table import VersionedTable, diff_rows
from scorevigil.sources.tables import Source, open_tables
from scorevigil.storage import new_temp_path, snapshot

LOAN_VALUE_COLUMNS = ("created_date", "status", "loan_amount")
_LOANS_SCHEMA = (
    "loan_id bigint, created_date timestamp_ntz, status string, loan_amount decimal(18,2), "
    "extracted_at timestamp_ntz, extract_id bigint"
)


def parse_extracts(records: DataFrame) -> DataFrame:
    """Parse timestamps and amounts, keep the raw strings, and add a ``reject_reason`` (null for valid records)."""
    parsed = records.selectExpr(
        "* EXCEPT (created_date, loan_amount)",
        "created_date AS raw_created_date",
        "loan_amount AS raw_loan_amount",
        # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
        f"stack(1, {parse_timestamp('created_date')}, {parse_amount('loan_amount')}) AS (created_date, loan_amount)",
    )
    reason = """
        CASE WHEN loan_id IS NULL THEN 'no_loan_id'
             WHEN created_date IS NULL THEN 'bad_created_date'
             WHEN loan_amount IS NULL AND raw_loan_amount IS NOT NULL THEN 'bad_loan_amount'
        END"""
    return parsed.select(
        "*",
        *named_columns(
            created_week=bucket_start("created_date", "week"), reject_reason=reason
        ),
    )


def load_extracts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate the extracts, then publish valid records to ``accepted`` and invalid ones to ``quarantine``.

    Each record is read and parsed once, and quarantined records keep their raw strings. Both tables are replaced
    atomically, so reruns are idempotent and readers see each record in exactly one table. Returns the union of the
    published tables.
    """
    publication = Publication(spark, output or new_temp_path(spark, "loan-extracts"))
    records = snapshot(
        parse_extracts(open_tables(spark, source).read("loan_extracts").distinct())
    )
    outputs = {
        "accepted": records.filter("reject_reason IS NULL").drop(
            "raw_created_date", "raw_loan_amount", "reject_reason"
        ),
        "quarantine": records.filter("reject_reason IS NOT NULL"),
    }
    tables = publication.read(publication.publish(outputs))
    published = tables["accepted"].unionByName(
        tables["quarantine"], allowMissingColumns=True
    )
    return published.select(
        "id",
        "loan_id",
        "created_date",
        "created_week",
        "status",
        "loan_amount",
        "reject_reason",
    )


def stored_loans(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned loans table, which tracks the extract record that last updated each loan."""
    return VersionedTable(
        spark, path, _LOANS_SCHEMA, ["loan_id"], partition_by="loan_id"
    )


def merge_extracts(table: VersionedTable, records: DataFrame) -> None:
    """Upsert each loan's latest valid record if it is newer than the stored row, by extract time and then id.

    The merge is idempotent and does not depend on how records are ordered or batched.
    """
    accepted = parse_extracts(records).filter("reject_reason IS NULL")
    latest_expr = (
        f"max(struct(extracted_at, id AS extract_id, {', '.join(LOAN_VALUE_COLUMNS)}))"
    )
    latest = snapshot(
        accepted.groupBy("loan_id")
        .agg(*named_columns(record=latest_expr))
        .select("loan_id", "record.*")
    )
    ordering_key = "struct(extracted_at, extract_id)"
    existing = table.read(matching=latest.select("loan_id")).selectExpr(
        "loan_id", f"{ordering_key} AS held"
    )
    upserts = latest.join(existing, "loan_id", "left").filter(
        f"held IS NULL OR {ordering_key} > held"
    )
    table.commit(upserts, table.next_version())


def upsert_extracts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_dates: Sequence[date] = (),
) -> DataFrame:
    """Upsert the extracts into the stored loans table and return its rows, diffed against the source ``loans``.

    A new table is initialised from ``loans``. ``run_dates`` split the extracts into separately committed
    batches: one ending before each date, and one for the remainder.
    """
    frames = open_tables(spark, source).read_all(
        {"loans": ["id", *LOAN_VALUE_COLUMNS], "loan_extracts": []}
    )
    loans = frames["loans"].withColumnRenamed("id", "loan_id")
    table = stored_loans(spark, output or new_temp_path(spark, "stored-loans"))
    if table.next_version() == 0:
        table.replace(
            loans.selectExpr("*", "NULL AS extracted_at", "NULL AS extract_id"), 0
        )
    for start, end in pairwise([None, *sorted(run_dates), None]):
        predicates = [
            f"extracted_at {op} {start_of_day(day)}"
            for op, day in ((">=", start), ("<", end))
            if day
        ]
        merge_extracts(
            table, frames["loan_extracts"].filter(" AND ".join(predicates) or "TRUE")
        )
    return diff_rows(
        loans, table.read().drop("extracted_at"), ["loan_id"], LOAN_VALUE_COLUMNS
    )
