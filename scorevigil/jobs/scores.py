"""Export flattened score documents and incrementally refresh the scored loans table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, Settings
from scorevigil.functions.times import start_of_day
from scorevigil.operators.decisions import APPLICATION_ID, DECISION_COLUMNS
from scorevigil.operators.joins import skew_safe_join
from scorevigil.plans.decisions import decision_scores
from scorevigil.plans.scoring import (
    COPIES,
    HIGH_CONFIDENCE,
    LABEL,
    required_loan_columns,
    scored_loans,
)
from scorevigil.sinks.publication import Publication
from scorevigil.sinks.stored_table import VersionedTable, diff_rows
from scorevigil.sources.schemas import AS_OF_COLUMNS
from scorevigil.sources.tables import Source, Tables, open_tables
from scorevigil.storage import new_temp_path, snapshot

DECISION_SCORES_TABLE = "decision_scores"
_SCORES_SCHEMA = f"loan_id bigint, score_5 double, {LABEL} int, {HIGH_CONFIDENCE} int, {COPIES} bigint"


def export_decision_scores(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish one row per decision and model, replacing any previous export, and return the published rows.

    Readers see the previous version until the new one is fully written.
    """
    export = Publication(spark, output or new_temp_path(spark, "export"))
    return export.read(
        export.publish({DECISION_SCORES_TABLE: decision_scores(spark, source)})
    )[DECISION_SCORES_TABLE]


def get_scores_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of scores, labels and report weights, with one row per scored loan."""
    return VersionedTable(
        spark, path, _SCORES_SCHEMA, ["loan_id"], partition_by="loan_id"
    )


def refresh_scores(
    table: VersionedTable, tables: Tables, since: date, settings: Settings = DEFAULTS
) -> None:
    """Incrementally refresh scores from source rows whose as-of timestamp is on or after ``since``, or null.

    Only potentially affected loans are rescored: new loans, loans whose application has a new
    decision, and all loans of a customer with a new fraud reason or log. ``since`` must be no later
    than the table's last refresh; overlap is safe.
    """
    frames = tables.read_all(
        {"loans": required_loan_columns(), "fraud_decisions": DECISION_COLUMNS},
        {
            "customer_fraud_reasons": ["customer_id"],
            "confirmed_fraud_logs": ["customer_id"],
        },
        {name: [column] for name, column in AS_OF_COLUMNS.items()},
    )
    is_new = {
        name: f"({column} >= {start_of_day(since)} OR {column} IS NULL)"
        for name, column in AS_OF_COLUMNS.items()
    }
    new_rows = {name: df.filter(is_new[name]) for name, df in frames.items()}
    applications = (
        new_rows["fraud_decisions"]
        .selectExpr(APPLICATION_ID, "TRUE AS decided")
        .distinct()
    )
    labels = new_rows["customer_fraud_reasons"].unionByName(
        new_rows["confirmed_fraud_logs"]
    )
    customers = labels.selectExpr("customer_id", "TRUE AS labelled").distinct()

    loans = skew_safe_join(
        skew_safe_join(frames["loans"], applications, APPLICATION_ID, "left"),
        customers,
        "customer_id",
        "left",
    )
    affected_loans = snapshot(loans.filter(f"{is_new['loans']} OR decided OR labelled"))
    # With a shuffle hash join, each task holds only its partition of ids. A sort-merge join would sort all decisions.
    application_ids = (
        affected_loans.select(APPLICATION_ID).distinct().hint("shuffle_hash")
    )
    decisions = skew_safe_join(
        frames["fraud_decisions"], application_ids, APPLICATION_ID, "left_semi"
    )
    new_scores = _build_score_rows(
        table,
        tables.replacing(loans=affected_loans, fraud_decisions=decisions),
        settings,
    )
    table.reconcile(
        table.read(matching=affected_loans.selectExpr("id AS loan_id")),
        new_scores,
        table.next_version(),
    )


def upsert_scored_loans(
    spark: SparkSession,
    source: Source,
    since: date,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the scored loans table with source changes from ``since`` onwards.

    A new table is first backfilled to its state as of ``since``. Returns every loan in the initial or
    current version with its ``outcome`` and current values, which are null for deleted loans.
    """
    tables = open_tables(spark, source)
    table = get_scores_table(spark, output or new_temp_path(spark, "scored-loans"))
    if table.next_version() == 0:
        table.replace(_build_score_rows(table, tables.known_before(since), settings), 0)
    refresh_scores(table, tables, since, settings)
    changes = diff_rows(table.read(before=1), table.read(), table.keys, table.values)
    return changes.select(*table.keys, "outcome", *table.values)


def _build_score_rows(
    table: VersionedTable, tables: Tables, settings: Settings
) -> DataFrame:
    loans = scored_loans(tables.spark, tables, settings, LABEL, HIGH_CONFIDENCE, COPIES)
    return loans.select(*table.keys, *table.values)
