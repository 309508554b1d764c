"""Data quality checks on the inputs: freshness, invalid records and scoring coverage."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, Settings
from scorevigil.functions.sql import literal, named_columns
from scorevigil.functions.times import to_local_time
from scorevigil.operators.decisions import (
    APPLICATION_ID,
    DECISION_COLUMNS,
    get_latest_decision_candidates,
    decision_join_condition,
    filter_since_model_start,
)
from scorevigil.operators.documents import parse_model_scores
from scorevigil.operators.joins import skew_safe_join
from scorevigil.operators.spreading import sum_by_key_partitioned, estimate_task_count
from scorevigil.plans.scoring import (
    COPIES,
    required_loan_columns,
    get_monitored_loans,
    scored_loans,
)
from scorevigil.session import run_concurrently
from scorevigil.sources.tables import Source, open_tables

# The time column of each source table that is checked for freshness.
SOURCE_TIME_COLUMNS = {
    "loans": "created_date",
    "fraud_decisions": "created_at",
    "customer_fraud_reasons": "created_at",
    "confirmed_fraud_logs": "created_at",
}

SOURCE_ROWS_PER_TASK = 600_000

_EXTRA_ENTRIES_EXPR = "IF(owner_id IS NULL, 0, entries - 1)"
_LOANS = ("application", "loans")
_DELIVERIES = ("decision", "entries")

# Check name -> (checked rows, failed rows), each given as an entity type and a SQL expression to sum over it.
SOURCE_CHECKS = {
    "loan_without_application": (_LOANS, ("application", "IF(known > 0, 0, loans)")),
    "loan_without_customer": (_LOANS, ("customer", "IF(known > 0, 0, loans)")),
    "loan_undated": (_LOANS, ("undated", "loans")),
    "amount_mismatch": (_LOANS, ("mismatch", "loans")),
    "decision_repeated": (_DELIVERIES, ("decision", "entries - 1")),
    "decision_without_application": (
        _DELIVERIES,
        ("application", "IF(known > 0, 0, entries)"),
    ),
    "decision_undated": (_DELIVERIES, ("undated", "entries")),
    "document_unreadable": (_DELIVERIES, ("unreadable", "entries")),
    "score_out_of_range": (_DELIVERIES, ("out_of_range", "entries")),
    "reason_without_customer": (
        ("customer", "entries"),
        ("customer", "IF(known > 0, 0, entries)"),
    ),
    "extra_log": (
        ("logged_customer", "entries"),
        ("logged_customer", _EXTRA_ENTRIES_EXPR),
    ),
    "extra_newest_risk": (
        ("newest_risk", "entries"),
        ("newest_risk", _EXTRA_ENTRIES_EXPR),
    ),
}
_ENTITY_TYPES = sorted(
    {entity_type for check in SOURCE_CHECKS.values() for entity_type, _ in check}
)
_COUNT_COLUMNS = ("known", "loans", "entries")


def data_freshness(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the time range and days behind the run date for the scored table and each timestamped source."""
    tables = open_tables(spark, source)
    frames = tables.read_all(
        {table: [time_column] for table, time_column in SOURCE_TIME_COLUMNS.items()}
    )
    scored_df = scored_loans(spark, tables, settings, COPIES)
    timestamp_dfs = [
        scored_df.selectExpr(
            "'scored_table' AS source_name", "created_date AS time", COPIES
        )
    ]
    timestamp_dfs += [
        frames[table].selectExpr(literal(table), time_column, "1")
        for table, time_column in SOURCE_TIME_COLUMNS.items()
    ]
    return (
        reduce(DataFrame.union, timestamp_dfs)
        .unionByName(
            _create_placeholder_rows(
                spark, "source_name", "scored_table", *SOURCE_TIME_COLUMNS
            ),
            allowMissingColumns=True,
        )
        .groupBy("source_name")
        .agg(
            *named_columns(
                row_count=f"coalesce(sum({COPIES}), 0)",
                undated_rows=f"coalesce(sum({COPIES}) FILTER (WHERE time IS NULL), 0)",
                earliest="min(time)",
                latest="max(time)",
                days_behind=f"datediff({literal(settings.as_of)}, max(time))",
            )
        )
    )


def source_quality_checks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the source data issues that silently drop, duplicate or distort report rows, with one row per check.

    Each table's columns are read once. Rows are counted by the ids they reference and the checks they fail, which
    avoids joins and reduces a hot key to one row per task. A separate row count determines the number of tasks.
    """
    frames = open_tables(spark, source).read_all(
        {
            "customer_applications": ["id"],
            "customers": ["id"],
            "loans": [
                APPLICATION_ID,
                "customer_id",
                "created_date",
                "loan_amount",
                "amount_cents",
            ],
            "fraud_decisions": DECISION_COLUMNS,
            "customer_fraud_reasons": ["customer_id"],
            "confirmed_fraud_logs": ["customer_id"],
            "identity_risk": [APPLICATION_ID, "row_num_recent"],
        }
    )
    check_exprs = (
        f"struct({literal(name)} AS check_name, {_total(*checked)} AS checked_rows, {_total(*failed)} AS failed_rows)"
        for name, (checked, failed) in SOURCE_CHECKS.items()
    )
    totals = _count_source_rows(spark, frames, settings).agg(
        *named_columns(checks=f"array({', '.join(check_exprs)})")
    )
    return totals.selectExpr("inline(checks)")


def scoring_coverage_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the loans excluded from scoring per week, attributing each to the first reason that applies.

    ``masked`` counts the loans whose latest decision has no score although an older qualifying decision does.
    """
    frames = open_tables(spark, source).read_all(
        {
            "loans": required_loan_columns(),
            "customer_applications": ["id"],
            "customers": ["id"],
            "fraud_decisions": DECISION_COLUMNS,
        }
    )
    applications = frames["customer_applications"].selectExpr(
        f"id AS {APPLICATION_ID}", "TRUE AS has_application"
    )
    customers = frames["customers"].selectExpr(
        "id AS customer_id", "TRUE AS has_customer"
    )
    decisions = parse_model_scores(
        filter_since_model_start(frames["fraud_decisions"], settings), settings
    ).selectExpr(
        "id",
        APPLICATION_ID,
        "created_at",
        "nanvl(score_5, NULL) IS NOT NULL AS has_score",
    )
    last_scored_expr = f"max({to_local_time('created_at', settings.loan_zone)}) FILTER (WHERE has_score)"
    decision_candidates = get_latest_decision_candidates(
        decisions, settings.loan_zone, "has_score", {"last_scored": last_scored_expr}
    )
    loans = skew_safe_join(
        get_monitored_loans(frames["loans"], settings),
        decision_candidates,
        APPLICATION_ID,
        "left",
        decision_join_condition("created_date"),
    )
    stage_conditions = {
        "no_application": "has_application IS NULL",
        "no_customer": "has_customer IS NULL",
        "no_decision": "decision_id IS NULL",
        "no_score": "NOT has_score",
        "scored": "TRUE",
    }
    stage_expr = f"CASE {' '.join(f'WHEN {condition} THEN {literal(name)}' for name, condition in stage_conditions.items())} END"
    counts = named_columns(
        loan_count="count(*)",
        **{name: f"count_if(stage = {literal(name)})" for name in stage_conditions},
        masked="count_if(stage = 'no_score' AND last_scored >= created_date)",
    )
    enriched_loans = loans.join(customers, "customer_id", "left").join(
        applications, APPLICATION_ID, "left"
    )
    return (
        enriched_loans.selectExpr("*", f"{stage_expr} AS stage")
        .groupBy("created_week")
        .agg(*counts)
    )


def _count_source_rows(
    spark: SparkSession, frames: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Count rows per entity, including null ids, in its own table (``known``), ``loans`` and others (``entries``)."""
    decision_failure_conditions = {
        "undated": "created_at IS NULL",
        "unreadable": "NOT readable",
        "out_of_range": "isnan(score_5) OR score_5 < 0 OR score_5 > 1",
    }
    loan_failure_conditions = {
        "undated": "created_date IS NULL",
        "mismatch": "100 * loan_amount != amount_cents",
    }
    decisions = parse_model_scores(frames["fraud_decisions"], settings)
    application_key = {"application": APPLICATION_ID}
    customer_key = {"customer": "customer_id"}
    count_dfs = [
        _explode_count_rows(
            frames["customer_applications"].dropna(), "known", {"application": "id"}
        ),
        _explode_count_rows(frames["customers"].dropna(), "known", {"customer": "id"}),
        _explode_count_rows(
            frames["loans"],
            "loans",
            application_key | customer_key,
            **loan_failure_conditions,
        ),
        _explode_count_rows(
            decisions,
            "entries",
            application_key | {"decision": "id"},
            **decision_failure_conditions,
        ),
        _explode_count_rows(frames["customer_fraud_reasons"], "entries", customer_key),
        _explode_count_rows(
            frames["confirmed_fraud_logs"],
            "entries",
            {"logged_customer": "customer_id"},
        ),
        _explode_count_rows(
            frames["identity_risk"],
            "entries",
            {"newest_risk": f"IF(row_num_recent = 1, {APPLICATION_ID}, NULL)"},
        ),
    ]
    row_counts = run_concurrently(spark, lambda rows: rows.count(), frames.values())
    num_tasks = estimate_task_count(spark, sum(row_counts), SOURCE_ROWS_PER_TASK)
    sum_exprs = {
        name: f"INT(tally = {index})" for index, name in enumerate(_COUNT_COLUMNS)
    }
    return sum_by_key_partitioned(
        reduce(DataFrame.union, count_dfs), ["owner", "owner_id"], sum_exprs, num_tasks
    )


def _explode_count_rows(
    rows: DataFrame,
    count_column: str,
    entity_keys: Mapping[str, str],
    **failure_conditions: str,
) -> DataFrame:
    """Explode each source row into one row per entity key and failed check, to be counted in ``count_column``.

    ``entity_keys`` maps entity types to id expressions. ``failure_conditions`` maps failure types to SQL
    predicates; each failure type is treated as an entity type with a null id.
    """
    stack_args = [
        f"{_ENTITY_TYPES.index(entity_type)}, {id_expr}, TRUE"
        for entity_type, id_expr in entity_keys.items()
    ]
    stack_args += [
        f"{_ENTITY_TYPES.index(failure_type)}, BIGINT(NULL), {condition}"
        for failure_type, condition in failure_conditions.items()
    ]
    stacked_df = rows.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (owner, owner_id, counts)"
    )
    return stacked_df.filter("counts").selectExpr(
        "owner", "owner_id", f"{_COUNT_COLUMNS.index(count_column)} AS tally"
    )


def _total(entity_type: str, count: str) -> str:
    return f"coalesce(sum({count}) FILTER (WHERE owner = {_ENTITY_TYPES.index(entity_type)}), 0)"


def _create_placeholder_rows(
    spark: SparkSession, column: str, *names: str
) -> DataFrame:
    """Create one placeholder row per name so that empty inputs still appear in a report."""
    return spark.sql(
        f"SELECT explode(array({', '.join(map(literal, names))})) AS {column}"
    )
