"""Entry points for reproducing the evaluation of model version 5 as of 2020-01-15 from a directory of tables.

The generic reports run through today, or take their dates, query or evaluator as arguments. This module
pins those arguments and also serves as a set of usage examples.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import OPERATIONAL, PROCESSING, TRIAL, Settings
from scorevigil.jobs import backfill, extracts, history, monitoring, scores
from scorevigil.plans import (
    custom,
    labels,
    learning,
    quality,
    reports,
    segments,
    trends,
)
from scorevigil.sources.tables import Source
from scorevigil.storage import new_temp_path

SETTINGS = Settings(run_date=date(2020, 1, 15))
NEW_KEY_START = date(2019, 4, 1)
CHALLENGER_START = date(2019, 7, 1)
LAST_PUBLISHED = date(2019, 12, 1)

# All decisions since the start date, with the previous model's scores.
PREVIOUS_MODEL_DECISIONS = """
    SELECT id AS decision_id,
           IF(:bucket_unit = 'day', DATE(created_at), trunc(DATE(created_at), :bucket_unit)) AS bucket_start,
           score_4 AS score
    FROM scored_decisions
    WHERE created_at > CAST(:start_date AS TIMESTAMP_NTZ)
"""


def monitoring_job(spark: SparkSession, source: Source) -> DataFrame:
    """Run the standard monitoring job and return the published cells."""
    return monitoring.monitoring_job(spark, source, settings=SETTINGS)


def monitoring_job_by_processing_time(spark: SparkSession, source: Source) -> DataFrame:
    """Run the monitoring job with loans dated by their processing start time."""
    return monitoring.monitoring_job(
        spark, source, settings=SETTINGS, variant=PROCESSING
    )


def monitoring_job_operational(spark: SparkSession, source: Source) -> DataFrame:
    """Run the monitoring job on the operational columns, comparing against the model's first 30 days."""
    return monitoring.monitoring_job(
        spark, source, settings=SETTINGS, variant=OPERATIONAL
    )


def monitoring_job_trial(spark: SparkSession, source: Source) -> DataFrame:
    """Run the monitoring job, comparing against the model's second 30 days. The baseline ends with that period."""
    return monitoring.monitoring_job(spark, source, settings=SETTINGS, variant=TRIAL)


def monitoring_job_restart(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cells after an interrupted and restarted run that moves the model start to ``NEW_KEY_START``."""
    return monitoring.restart_drill(
        spark, source, SETTINGS, replace(SETTINGS, model_start=NEW_KEY_START)
    )


def versioned_publishing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the data visible to readers after an aborted model start change and after a switch to processing time."""
    aborted_settings = replace(SETTINGS, model_start=NEW_KEY_START)
    return monitoring.versioning_drill(
        spark, source, SETTINGS, aborted_settings, PROCESSING
    )


def period_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the last 30 days with the previous 30 days and the long-term metrics."""
    return reports.period_report(spark, source, SETTINGS)


def period_report_lagged(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the two 30-day periods up to 2019-11-15."""
    return trends.period_report_lagged(spark, source, SETTINGS)


def period_report_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the 30-day comparisons for every Monday since the model start."""
    return backfill.backfill_period_reports(spark, source, settings=SETTINGS)


def baseline_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the last 30 days with the launch period."""
    return trends.baseline_delta(spark, source, SETTINGS)


def trailing_30_day_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute trailing 30-day metrics for each day."""
    return trends.trailing_report(spark, source, SETTINGS, days=30)


def date_range_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report on the 45 days starting one year after the model's launch."""
    return reports.date_range_report(
        spark, source, date(2019, 9, 15), date(2019, 10, 30), SETTINGS
    )


def seasoned_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly metrics for loans whose first installment was due by 2019-11-12."""
    return reports.seasoned_report(spark, source, SETTINGS)


def weekly_class_separation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the weekly score separation between fraud and non-fraud loans using a custom evaluator."""
    return custom.custom_weekly_metrics(
        spark, source, custom.class_separation, SETTINGS
    )


def weekly_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly monetary exposure and the concentration of model misses using a custom row-level evaluator."""
    return custom.custom_row_metrics(spark, source, custom.exposure, SETTINGS)


def weekly_associations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the weekly association of verdicts with fraud, and scores with amounts, using a Python evaluator."""
    return custom.python_metrics(
        spark, source, custom.ASSOCIATION_EVALUATOR, ["created_week"], SETTINGS
    )


def previous_model_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report by month what version 4 would have flagged since the model start, using a custom query."""
    return custom.caller_query_scoring(
        spark, source, PREVIOUS_MODEL_DECISIONS, SETTINGS, bucket_unit="month"
    )


def weekly_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Report changes to the weekly metrics since they were last published."""
    return trends.weekly_restatement(spark, source, LAST_PUBLISHED, SETTINGS)


def scored_table_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the scored loans and report changes since the last publication."""
    return scores.upsert_scored_loans(spark, source, LAST_PUBLISHED, settings=SETTINGS)


def states_when_last_published(spark: SparkSession, source: Source) -> DataFrame:
    """Build a new loan history and return each loan's score, verdict and label as of the last publication."""
    history_path = new_temp_path(spark, "loan-history")
    history.record_history(spark, source, history_path, SETTINGS)
    return history.states_at(
        spark, history_path, datetime.combine(LAST_PUBLISHED, time.min)
    )


def loan_extract_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the extracts in two batches, split at the last publication, and return the stored loans."""
    return extracts.upsert_extracts(spark, source, run_dates=[LAST_PUBLISHED])


def data_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Report the data lag of each source."""
    return quality.data_freshness(spark, source, SETTINGS)


def label_maturity_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the label maturity curve for each monthly cohort."""
    return labels.label_maturity_curve(spark, source, SETTINGS)


def matured_fraud_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Project each week's fraud rate at label maturity."""
    return labels.matured_fraud_rate(spark, source, SETTINGS)


def mix_adjusted_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report on the last 30 days, reweighted to the segment mix at launch."""
    return segments.mix_adjusted_report(spark, source, SETTINGS)


def challenger_model(spark: SparkSession, source: Source) -> DataFrame:
    """Score loans from July 2019 onward with a challenger model trained on earlier loans."""
    return learning.challenger_model(spark, source, CHALLENGER_START, SETTINGS)


def drift_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Measure drift by how well a classifier separates loans in the last 30 days from those at launch."""
    return learning.drift_classifier(spark, source, SETTINGS)
