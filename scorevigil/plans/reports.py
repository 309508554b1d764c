"""Weekly, period and baseline reports, and other time-based breakdowns of the same metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import (
    DEFAULTS,
    PROCESSING,
    STANDARD,
    STANDARD_METRICS,
    WEIGHTED_BY_COPIES,
    Roles,
    Settings,
    Variant,
)
from scorevigil.functions.sql import literal
from scorevigil.functions.times import (
    DATE_UNITS,
    DateRange,
    bucket_start,
    start_of_day,
    validate_unit,
)
from scorevigil.operators.metrics import evaluate
from scorevigil.operators.periods import (
    BASELINE,
    build_weekly_baseline,
    evaluate_by_bucket,
    evaluate_by_period,
    sort_report,
    transpose_period_metrics,
    resolve_periods,
)
from scorevigil.plans.scoring import (
    COPIES,
    EXTRA_SOURCE_COLUMNS,
    HIGH_CONFIDENCE,
    LABEL,
    scored_loans,
)
from scorevigil.sources.tables import Source, open_tables

METRICS_WITH_COUNT = ("row_count", *STANDARD_METRICS)


def weekly_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    variant: Variant = STANDARD,
    roles: Roles | None = None,
) -> DataFrame:
    """Compute model performance metrics for each week that has scored loans.

    ``roles`` overrides the variant's mapping of scored-loan columns to metric inputs.
    """
    roles = roles or variant.roles
    extra_columns = [
        column for column in roles.columns if column in EXTRA_SOURCE_COLUMNS
    ]
    loans = scored_loans(spark, source, settings, *extra_columns, variant=variant)
    report = evaluate_by_bucket(
        loans, variant.week_column, "week", variant.weekly_metrics, roles
    )
    return sort_report(report, variant.week_column)


def period_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    variant: Variant = STANDARD,
) -> DataFrame:
    """Compare the last 30 days with the previous 30 and the variant's long-term period, with one row per metric.

    In the standard variant, ``initial_values`` covers everything after the first 30 days of scored loans.
    """
    loans = scored_loans(spark, source, settings, LABEL, COPIES, variant=variant)
    loans, periods = resolve_periods(loans, variant.periods, settings, variant.roles)
    period_metrics = evaluate_by_period(
        loans, periods, variant.summary_metrics, variant.roles
    )
    return transpose_period_metrics(period_metrics, periods, variant.summary_metrics)


def baseline_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    variant: Variant = STANDARD,
) -> DataFrame:
    """Repeat the launch-period metrics for every week, for use as a constant baseline in weekly charts.

    The missed fraud amount is the total for the entire launch period, not a weekly value.
    """
    loans = scored_loans(spark, source, settings, LABEL, COPIES, variant=variant)
    loans, periods = resolve_periods(
        loans, {BASELINE: variant.baseline}, settings, variant.roles
    )
    return build_weekly_baseline(
        loans,
        periods[BASELINE],
        variant.week_column,
        variant.summary_metrics,
        variant.roles,
    )


def confirmed_label_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the weekly report using high-confidence fraud as the label instead of suspected fraud."""
    return weekly_report(
        spark,
        source,
        settings,
        roles=replace(WEIGHTED_BY_COPIES, label=HIGH_CONFIDENCE),
    )


def weekly_report_per_loan(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the weekly report counting each loan once, with the omitted weight in ``extra_copies``."""
    loans = scored_loans(spark, source, settings, LABEL, COPIES)
    sum_exprs = {"loan_count": "1", "extra_copies": f"{COPIES} - 1"}
    return evaluate(
        loans, ["created_week"], [*sum_exprs, *STANDARD_METRICS], sums=sum_exprs
    )


def weekly_confusion(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the weekly confusion matrix and dollar totals. ``fraudmissed_rate`` is a fraction of all rows."""
    counts = [
        "row_count",
        "true_positives",
        "false_positives",
        "false_negatives",
        "true_negatives",
    ]
    amounts = ["total_amount", "fraud_amount"]
    rates = ["fraudrate_dollar", "fraudmissed_rate"]
    loans = scored_loans(spark, source, settings, LABEL, COPIES)
    return evaluate(
        loans, ["created_week"], counts + amounts + rates, WEIGHTED_BY_COPIES
    ).selectExpr(
        "created_week",
        *counts,
        *(f"CAST(coalesce({name}, 0) AS DECIMAL(28, 2)) AS {name}" for name in amounts),
        *rates,
    )


def label_cardinality(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows per class and the distinct labels in each week, to identify weeks with too little data."""
    loans = scored_loans(spark, source, settings, LABEL, COPIES)
    class_counts = evaluate(
        loans, ["created_week"], ["fraud_rows", "clean_rows"], WEIGHTED_BY_COPIES
    )
    return class_counts.selectExpr(
        "*", "INT(fraud_rows > 0) + INT(clean_rows > 0) AS label_count"
    )


def single_class_weeks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weeks with only fraud or only non-fraud loans, for which ROC AUC is undefined."""
    weeks = label_cardinality(spark, source, settings).filter("label_count = 1")
    return weeks.selectExpr(
        "created_week",
        "INT(fraud_rows > 0) AS only_label",
        "fraud_rows + clean_rows AS row_count",
    )


def bucket_reports(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    units: Sequence[str] = ("day", "month", "quarter"),
    variant: Variant = PROCESSING,
) -> DataFrame:
    """Compute metrics at several time granularities at once, evaluating each bucket on its own rows."""
    for unit in units:
        validate_unit(unit, DATE_UNITS)
    bucket_structs = ", ".join(
        f"struct({literal(unit)} AS bucket_unit, {bucket_start(variant.time_column, unit)} AS bucket_start)"
        for unit in dict.fromkeys(units)
    )
    loans = scored_loans(spark, source, settings, LABEL, COPIES, variant=variant)
    bucketed_loans = loans.selectExpr("*", f"inline(array({bucket_structs}))")
    return evaluate(
        bucketed_loans,
        ["bucket_unit", "bucket_start"],
        METRICS_WITH_COUNT,
        variant.roles,
    )


def date_range_report(
    spark: SparkSession,
    source: Source,
    start: date,
    end: date,
    settings: Settings = DEFAULTS,
    variant: Variant = PROCESSING,
) -> DataFrame:
    """Return one row of metrics for the loans from ``start`` (inclusive) to ``end`` (exclusive).

    The range filters loans only: their decisions and labels may fall outside it.
    """
    loans = scored_loans(
        spark, source, settings, LABEL, COPIES, variant=variant, since=start
    )
    # A loan has one row per distinct set of identity flags, so only its first row adds to the loan count.
    loans_in_range = loans.filter(
        DateRange(start, end).holds(variant.time_column)
    ).selectExpr(
        "*", f"row_number() OVER (PARTITION BY loan_id ORDER BY {COPIES}) AS occurrence"
    )
    report = evaluate(
        loans_in_range,
        [],
        ["loans", *METRICS_WITH_COUNT],
        variant.roles,
        {"loans": "INT(occurrence = 1)"},
    )
    return report.selectExpr(
        "row_count", "coalesce(loans, 0) AS loan_count", *STANDARD_METRICS
    )


def seasoned_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    seasoning_days: int = 64,
) -> DataFrame:
    """Compute weekly metrics for loans whose first installment was due at least ``seasoning_days`` ago."""
    tables = open_tables(spark, source)
    due_by = start_of_day(settings.as_of - timedelta(seasoning_days))
    seasoned_installments = tables.read("installments").filter(
        f"installment_number = 1 AND installment_date <= {due_by}"
    )
    loans = scored_loans(spark, tables, settings, LABEL, COPIES)
    seasoned_loans = loans.join(
        seasoned_installments.select("loan_id").distinct(), "loan_id"
    )
    return evaluate(
        seasoned_loans, ["created_week"], METRICS_WITH_COUNT, WEIGHTED_BY_COPIES
    )
