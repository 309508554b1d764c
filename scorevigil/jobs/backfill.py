"""Point-in-time backfill of the 30-day comparisons for past weekly runs."""

from __future__ import annotations

import calendar
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, STANDARD_METRICS, WEIGHTED_BY_COPIES, Settings
from scorevigil.functions.sql import literal
from scorevigil.functions.times import DateRange, bucket_start
from scorevigil.operators.metrics import evaluate
from scorevigil.operators.running import range_partition_scores
from scorevigil.plans.reports import METRICS_WITH_COUNT
from scorevigil.plans.scoring import COPIES, LABEL_TIME, scored_loans
from scorevigil.session import small_tasks
from scorevigil.sinks.publication import Publication
from scorevigil.sources.tables import Source
from scorevigil.storage import new_temp_path, snapshot

HISTORY_TABLE = "period_history"
# Target number of rows ranked per task, counting a loan once for each run that includes it.
RANKED_ROWS_PER_TASK = 100_000
_LOOKBACK = timedelta(60)
_RUNS_PER_LOAN = _LOOKBACK.days // 7 + 1
_HISTORY_SCHEMA = ", ".join(
    [
        "period_name string",
        "row_count bigint",
        *(f"{metric} double" for metric in STANDARD_METRICS),
        "run_date date",
    ]
)

log = logging.getLogger(__name__)


def backfill_period_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    first_run: date | None = None,
    last_run: date | None = None,
    resume: bool = False,
    runs_per_commit: int = 104,
) -> DataFrame:
    """Backfill the history table with period comparisons for every Monday in a range, and return the full history.

    The range defaults to the model start through the run date. Rerunning a date overwrites only that date. With
    ``resume``, completed dates are skipped. The table has at most three rows per Monday, so each commit publishes
    the full table as a new version that can be rolled back. Concurrent backfills to one location are not supported.
    """
    location = output or new_temp_path(spark, "period-history")
    first_run, last_run = first_run or settings.model_start, last_run or settings.as_of
    completed = (
        {
            row.run_date
            for row in _read_current_table(spark, location).select("run_date").collect()
        }
        if resume
        else set()
    )
    days = (
        first_run + timedelta(offset)
        for offset in range((last_run - first_run).days + 1)
    )
    pending = [
        day for day in days if day.weekday() == calendar.MONDAY and day not in completed
    ]

    loans = scored_loans(
        spark,
        source,
        settings,
        LABEL_TIME,
        COPIES,
        since=min(pending, default=last_run) - _LOOKBACK,
    )
    # Keep tasks small because scoring sorts each task's entire input: the decisions with their score documents,
    # then both sides of every join.
    with small_tasks(loans):
        if len(pending) > runs_per_commit:
            loans = snapshot(
                loans.select(
                    "created_week",
                    *replace(WEIGHTED_BY_COPIES, label=LABEL_TIME).columns,
                )
            )
        for start in range(0, len(pending), runs_per_commit):
            run_dates = pending[start : start + runs_per_commit]
            dates_sql = ", ".join(map(literal, run_dates))
            # Add a marker row with a null period so that dates with no loans are also recorded as completed.
            completion_markers = spark.sql(
                f"SELECT explode(array({dates_sql})) AS run_date"
            )
            new_rows = periods_as_known(loans, run_dates).unionByName(
                completion_markers, allowMissingColumns=True
            )
            history = (
                _read_current_table(spark, location)
                .filter(f"run_date NOT IN ({dates_sql})")
                .unionByName(new_rows)
            )
            metadata = {
                **asdict(settings),
                "first_run": run_dates[0],
                "last_run": run_dates[-1],
            }
            Publication(spark, location).publish(
                {HISTORY_TABLE: history.hint("rebalance")}, metadata
            )
            log.info("wrote the runs from %s to %s", run_dates[0], run_dates[-1])
    return read_history(spark, location)


def periods_as_known(loans: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Compute ``current`` and ``prev30`` metrics for each Monday, using only labels recorded before that date.

    A loan appears in up to nine runs. Loans are range-partitioned by score before being exploded per run, so the
    fan-out happens in tasks sized for it, and only the exploded rows with fraud are shuffled.
    """
    lookback_range = DateRange(min(run_dates) - _LOOKBACK, max(run_dates))
    loans_in_range = loans.filter(lookback_range.holds("created_date")).selectExpr(
        "*",
        "DATE(created_date) AS created_day",
        f"{bucket_start(LABEL_TIME, 'week')} AS label_week",
    )
    # After aggregation, rows per score are bounded by the date combinations, however many loans share that score.
    score_bands = range_partition_scores(
        loans_in_range,
        [],
        WEIGHTED_BY_COPIES.score,
        {COPIES: COPIES, "amount": f"{WEIGHTED_BY_COPIES.amount} * {COPIES}"},
        apart=["prediction", "created_week", "created_day", "label_week"],
        band_rows=RANKED_ROWS_PER_TASK // min(len(run_dates), _RUNS_PER_LOAN),
    )
    scores_by_run = (
        score_bands.selectExpr(
            "*",
            "explode(sequence(7, datediff(created_day, created_week) + 60, 7)) AS days_on",
        )
        .selectExpr("*", "created_week + days_on AS run_date")
        .filter(f"run_date IN ({', '.join(map(literal, run_dates))})")
        .selectExpr(
            "*",
            "IF(datediff(run_date, created_day) <= 30, 'current', 'prev30') AS period_name",
            "IF(label_week < run_date, 1, 0) AS known_fraud",
        )
    )
    # Amounts are already multiplied by the copy count and must not be weighted again.
    roles = replace(WEIGHTED_BY_COPIES, label="known_fraud", amount=None)
    amount_exprs = {
        "fraud_amount": "IF(known_fraud = 1, amount, NULL)",
        "missed_amount": "IF(known_fraud = 1 AND prediction = 0, amount, NULL)",
    }
    return evaluate(
        scores_by_run,
        ["run_date", "period_name"],
        METRICS_WITH_COUNT,
        roles,
        amount_exprs,
        placed=True,
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history table, returning one row per run date and period that had loans."""
    return (
        _read_current_table(spark, path)
        .filter("period_name IS NOT NULL")
        .selectExpr("run_date", "period_name", *METRICS_WITH_COUNT)
    )


def _read_current_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current table version, or return an empty DataFrame before the first commit."""
    publication = Publication(spark, path)
    return (
        publication.read()[HISTORY_TABLE]
        if publication.versions()
        else spark.read.schema(_HISTORY_SCHEMA).parquet()
    )
