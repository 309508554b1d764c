"""Compute metrics by calendar bucket or named period, and reshape them for reporting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from scorevigil.config import PER_LOAN, STANDARD_METRICS, Period, Roles, Settings
from scorevigil.functions.sql import literal, named_columns, quoted
from scorevigil.functions.times import DateRange, bucket_start
from scorevigil.operators.metrics import evaluate
from scorevigil.sources.tables import require_columns
from scorevigil.storage import snapshot

WEEK = "week"
BASELINE = "baseline"

# Metric aliases for the period and baseline reports, where they differ from the weekly report's names.
PERIOD_ROW_NAMES = {
    "fraud_rate": "fraudrate",
    "false_positive_rate": "falsepositive_rate",
}
BASELINE_COLUMN_PREFIXES = {
    **PERIOD_ROW_NAMES,
    "f1score": "f1",
    "auc_pr": "aucpr",
    "auc_roc": "aucroc",
    "avg_score": "avgscore",
}


def with_time_bucket(
    df: DataFrame, name: str, unit: str, time_column: str = PER_LOAN.time
) -> DataFrame:
    """Add or replace a column with the start of each row's calendar bucket."""
    return df.withColumn(name, expr(bucket_start(quoted(time_column), unit)))


def evaluate_by_bucket(
    df: DataFrame,
    name: str,
    unit: str,
    metrics: Sequence[str] = STANDARD_METRICS,
    roles: Roles = PER_LOAN,
) -> DataFrame:
    """Compute metrics for each non-empty calendar bucket, with the bucket start in column ``name``."""
    return evaluate(
        with_time_bucket(_drop_null_times(df, roles), name, unit, roles.time),
        [name],
        metrics,
        roles,
    )


def resolve_periods(
    df: DataFrame,
    periods: Mapping[str, Period],
    settings: Settings,
    roles: Roles = PER_LOAN,
) -> tuple[DataFrame, dict[str, DateRange]]:
    """Resolve periods to date ranges, and return the DataFrame to evaluate along with those ranges.

    If any period is relative to the earliest row, the role columns are materialized first to avoid recomputing the
    input. The earliest date is captured by an observation during materialization, so it needs no extra job.
    """
    first_day: date | None = None
    if any(period.depends_on_data for period in periods.values()):
        require_columns(df.columns, roles.columns, "the scored input")
        scored_date = f"IF(nanvl({quoted(roles.score)}, NULL) IS NULL, NULL, CAST({quoted(roles.time)} AS DATE))"
        observation = Observation()
        projected_df = df.selectExpr(*map(quoted, roles.columns))
        df = snapshot(
            projected_df.observe(observation, *named_columns(day=f"min({scored_date})"))
        )
        first_day = observation.get["day"]
    settings = replace(settings, run_date=settings.as_of)
    return df, {
        name: period.dates(settings, first_day) for name, period in periods.items()
    }


def explode_periods(
    df: DataFrame,
    periods: Mapping[str, DateRange],
    roles: Roles = PER_LOAN,
    weeks: bool = False,
) -> DataFrame:
    """Emit each row once per ``period`` that contains it, so overlapping periods can be evaluated in one pass.

    With ``weeks``, every row is also emitted for the period ``WEEK``, with its week start (Monday) in ``week``.
    """
    time_column = quoted(roles.time)
    tags = [
        f"IF({dates.holds(time_column)}, {literal(name)}, NULL)"
        for name, dates in periods.items()
    ]
    if weeks:
        tags.append(literal(WEEK))
        df = _drop_null_times(df, roles)
    else:
        df = df.filter(
            " OR ".join(dates.holds(time_column) for dates in periods.values())
        )
    tagged_df = df.withColumn(
        "period", expr(f"explode(array({', '.join(tags)}))")
    ).filter("period IS NOT NULL")
    if not weeks:
        return tagged_df
    return tagged_df.withColumn(
        WEEK,
        expr(
            f"IF(period = {literal(WEEK)}, {bucket_start(time_column, 'week')}, NULL)"
        ),
    )


def evaluate_by_period(
    df: DataFrame,
    periods: Mapping[str, DateRange],
    metrics: Sequence[str] = STANDARD_METRICS,
    roles: Roles = PER_LOAN,
    weeks: bool = False,
) -> DataFrame:
    """Compute metrics for each non-empty ``period`` and, with ``weeks``, for each ``week`` in the same pass."""
    return evaluate(
        explode_periods(df, periods, roles, weeks),
        ["period", WEEK] if weeks else ["period"],
        metrics,
        roles,
    )


def transpose_period_metrics(
    metrics_df: DataFrame,
    periods: Iterable[str],
    metrics: Sequence[str],
    spelling: Mapping[str, str] = PERIOD_ROW_NAMES,
) -> DataFrame:
    """Transpose the result of ``evaluate_by_period`` to one row per metric, in order, and one column per period.

    The output shape is fixed: an empty period produces a column of nulls.
    """
    summary_df = metrics_df.agg(
        *named_columns(
            **{period: _period_metrics_expr(period, metrics) for period in periods}
        )
    )
    columns = [quoted(period) for period in summary_df.columns]
    stack_args = []
    for metric in metrics:
        stack_args += [
            literal(spelling.get(metric, metric)),
            *(f"DOUBLE({column}.{metric})" for column in columns),
        ]
    return summary_df.selectExpr(
        f"stack({len(metrics)}, {', '.join(stack_args)}) AS (metric, {', '.join(columns)})"
    )


def pivot_metrics(
    metrics_df: DataFrame,
    key: str,
    pivot_column: str,
    pivot_values: Sequence[str],
    metrics: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per ``key`` with ``<name>_<value>`` columns. ``metrics`` maps each name to its source column."""
    agg_exprs = {
        f"{name}_{value}": f"max({metric}) FILTER (WHERE {pivot_column} = {literal(value)})"
        for name, metric in metrics.items()
        for value in pivot_values
    }
    return metrics_df.groupBy(key).agg(*named_columns(**agg_exprs))


def join_baseline_to_weeks(
    metrics_df: DataFrame, week_column: str, metrics: Sequence[str]
) -> DataFrame:
    """Repeat the ``BASELINE`` metrics for each week of ``evaluate_by_period(..., weeks=True)``, in ascending order."""
    summary_df = metrics_df.agg(
        *named_columns(
            weeks=f"sort_array(collect_list({WEEK}))",
            baseline=_period_metrics_expr(BASELINE, metrics),
        )
    )
    return summary_df.selectExpr(
        f"explode(weeks) AS {quoted(week_column)}",
        *(
            f"baseline.{metric} AS {BASELINE_COLUMN_PREFIXES.get(metric, metric)}_baseline"
            for metric in metrics
        ),
    )


def build_weekly_baseline(
    df: DataFrame,
    baseline: DateRange,
    week_column: str,
    metrics: Sequence[str] = STANDARD_METRICS,
    roles: Roles = PER_LOAN,
) -> DataFrame:
    """Compute the baseline period's metrics and repeat them for every non-empty week."""
    score = quoted(roles.score)
    tagged_df = explode_periods(
        df.filter(f"nanvl({score}, NULL) IS NOT NULL"),
        {BASELINE: baseline},
        roles,
        weeks=True,
    )
    # Weekly rows only identify which weeks exist. A constant score collapses each week to one row before the shuffle.
    masked_df = tagged_df.withColumn(
        roles.score, expr(f"IF({WEEK} IS NULL, {score}, 0)")
    )
    return join_baseline_to_weeks(
        evaluate(masked_df, ["period", WEEK], metrics, roles), week_column, metrics
    )


def sort_report(report_df: DataFrame, *columns: str) -> DataFrame:
    """Sort a small, calendar-bounded report in one partition, avoiding the sampling pass of ``orderBy``."""
    return report_df.coalesce(1).sortWithinPartitions(*columns)


def _period_metrics_expr(period: str, metrics: Sequence[str]) -> str:
    return (
        f"first(struct({', '.join(metrics)})) FILTER (WHERE period = {literal(period)})"
    )


def _drop_null_times(df: DataFrame, roles: Roles) -> DataFrame:
    require_columns(df.columns, [roles.time], "the scored input")
    return df.filter(f"{quoted(roles.time)} IS NOT NULL")
