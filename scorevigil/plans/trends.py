"""Metric trends: comparisons with previous periods, the launch baseline and previously published results."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import (
    DEFAULTS,
    LAST_30_DAYS,
    LAUNCH,
    PREVIOUS_30_DAYS,
    STANDARD_METRICS,
    WEIGHTED_BY_COPIES,
    Settings,
)
from scorevigil.functions.sql import literal, named_columns
from scorevigil.operators.metrics import (
    RANKING_METRICS,
    evaluate,
    aggregate_totals,
    roll_up_totals,
    compute_metrics_from_totals,
)
from scorevigil.operators.periods import (
    BASELINE,
    evaluate_by_period,
    transpose_period_metrics,
    pivot_metrics,
    with_time_bucket,
)
from scorevigil.plans.scoring import COPIES, LABEL, scored_loans
from scorevigil.sources.tables import Source, open_tables

QUALITY_METRICS = ("precision", "recall", "f1score", "auc_pr", "auc_roc")

# Floating-point tolerance for AUC values, which vary with summation order. Ratios of counts compare exactly.
_SUMMATION_TOLERANCE = 1e-13


def period_report_lagged(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    lag_months: int = 2,
) -> DataFrame:
    """Compare the last two 30-day periods as of ``lag_months`` ago, so that most fraud labels have arrived."""
    year, month = divmod(
        settings.as_of.year * 12 + settings.as_of.month - 1 - lag_months, 12
    )
    day = min(settings.as_of.day, calendar.monthrange(year, month + 1)[1])
    lagged_settings = replace(settings, run_date=date(year, month + 1, day))
    periods = {
        "current_values": LAST_30_DAYS.dates(lagged_settings),
        "prev30_values": PREVIOUS_30_DAYS.dates(lagged_settings),
    }
    loans_df = scored_loans(
        spark, source, settings, LABEL, COPIES, since=periods["prev30_values"].start
    )
    metrics_df = evaluate_by_period(loans_df, periods, roles=WEIGHTED_BY_COPIES)
    return transpose_period_metrics(metrics_df, periods, STANDARD_METRICS).selectExpr(
        "*", "current_values - prev30_values AS difference"
    )


def baseline_delta(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the absolute change in each metric between the launch period and the last 30 days."""
    periods = {
        "baseline_value": LAUNCH.dates(settings),
        "current_value": LAST_30_DAYS.dates(settings),
    }
    metrics_df = evaluate_by_period(
        scored_loans(spark, source, settings, LABEL, COPIES),
        periods,
        roles=WEIGHTED_BY_COPIES,
    )
    return transpose_period_metrics(metrics_df, periods, STANDARD_METRICS).selectExpr(
        "*", "abs(current_value - baseline_value) AS absolute_difference"
    )


def trailing_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, days: int = 30
) -> DataFrame:
    """Compute additive metrics over the preceding ``days`` for each date after the model start, up to the run date.

    Loans are pre-aggregated by day, so only the daily totals are exploded across the overlapping windows.
    """
    start_date = literal(settings.model_start + timedelta(1))
    end_date = literal(settings.as_of)
    loans_df = with_time_bucket(
        scored_loans(spark, source, settings, LABEL, COPIES), "day", "day"
    )
    exploded_df = aggregate_totals(loans_df, ["day"], WEIGHTED_BY_COPIES).selectExpr(
        "* EXCEPT (day)", f"explode(sequence(day + 1, day + {days})) AS report_date"
    )
    date_spine_df = spark.range(
        0, (settings.as_of - settings.model_start).days, numPartitions=1
    ).selectExpr(f"{start_date} + INT(id) AS report_date")
    totals_df = exploded_df.filter(f"report_date <= {end_date}").unionByName(
        date_spine_df, allowMissingColumns=True
    )
    metrics = [
        "row_count",
        *(metric for metric in STANDARD_METRICS if metric not in RANKING_METRICS),
    ]
    return compute_metrics_from_totals(
        roll_up_totals(totals_df, ["report_date"]), ["report_date"], metrics
    )


def degradation_alerts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    metrics: Sequence[str] = QUALITY_METRICS,
    min_weeks: int = 3,
) -> DataFrame:
    """Return one alert per metric and streak of at least ``min_weeks`` calendar weeks below the launch baseline.

    A week without loans, or in which the metric is undefined, ends a streak.
    """
    loans_df = scored_loans(spark, source, settings, LABEL, COPIES)
    metrics_df = evaluate_by_period(
        loans_df,
        {BASELINE: LAUNCH.dates(settings)},
        metrics,
        WEIGHTED_BY_COPIES,
        weeks=True,
    )
    tolerance_expr = f"IF(metric IN ({', '.join(map(literal, sorted(RANKING_METRICS)))}), {literal(_SUMMATION_TOLERANCE)}, 0)"
    below_baseline_df = (
        metrics_df.unpivot("week", list(metrics), "metric", "value")
        .selectExpr(
            "*",
            "max(IF(week IS NULL, value, NULL)) OVER (PARTITION BY metric) AS baseline_value",
        )
        .filter(f"value < baseline_value - {tolerance_expr}")
    )
    streaks_df = (
        below_baseline_df.selectExpr(
            "*",
            "week - 7 * row_number() OVER (PARTITION BY metric ORDER BY week) AS streak",
        )
        .groupBy("metric", "streak")
        .agg(
            *named_columns(
                first_week="min(week)",
                last_week="max(week)",
                week_count="INT(count(*))",
                worst_value="min(value)",
                baseline_value="max(baseline_value)",
            )
        )
    )
    return streaks_df.filter(f"week_count >= {min_weeks}").drop("streak")


def weekly_restatement(
    spark: SparkSession,
    source: Source,
    published_on: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare weekly metrics as of ``published_on`` with values restated for late-arriving labels and decisions."""
    tables = open_tables(spark, source)
    published_df, current_df = (
        scored_loans(spark, snapshot, settings, LABEL, COPIES).selectExpr(
            "*", f"{literal(version)} AS version"
        )
        for version, snapshot in (
            ("before", tables.known_before(published_on)),
            ("now", tables),
        )
    )
    metrics_by_alias = {"rows": "row_count", "fraud": "fraud_rows"} | {
        name: name for name in ("precision", "recall", "auc_roc")
    }
    weekly_df = evaluate(
        published_df.unionByName(current_df),
        ["version", "created_week"],
        list(metrics_by_alias.values()),
        WEIGHTED_BY_COPIES,
    )
    comparison_df = pivot_metrics(
        weekly_df, "created_week", "version", ["before", "now"], metrics_by_alias
    )
    return comparison_df.filter("rows_before > 0").fillna(0, ["rows_now", "fraud_now"])
