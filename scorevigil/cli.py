"""Command-line interface: ``python -m scorevigil <command> --help``."""

from __future__ import annotations

import inspect
import json
import logging
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, VARIANTS, Settings
from scorevigil.jobs import (
    audit,
    backfill,
    exports,
    extracts,
    history,
    imports,
    monitoring,
    scores,
    warehouse,
)
from scorevigil.plans import (
    calibration,
    casework,
    custom,
    decisions,
    drift,
    estimates,
    labels,
    learning,
    quality,
    reports,
    scoring,
    segments,
    thresholds,
    trends,
    versions,
)
from scorevigil.session import build_session
from scorevigil.sinks.publication import Publication
from scorevigil.sources.buckets import BucketedTables
from scorevigil.sources.database import Database
from scorevigil.sources.streams import read_file_stream
from scorevigil.sources.tables import FILE_FORMATS, Tables
from scorevigil.streaming import decisions as decision_streams
from scorevigil.streaming import loans as loan_streams

SOURCES = {
    **{
        file_format: partial(Tables.in_folder, file_format=file_format)
        for file_format in FILE_FORMATS
    },
    "csv-lines": Tables.in_exports,
    "catalog": Tables.in_catalog,
    "buckets": BucketedTables,
}

JOBS = {
    "monitor": monitoring.monitoring_job,
    "backfill": backfill.backfill_period_reports,
    "load-extracts": extracts.load_extracts,
    "merge-extracts": extracts.upsert_extracts,
    "export-scores": scores.export_decision_scores,
    "refresh-scores": scores.upsert_scored_loans,
    "record-history": history.record_history,
    "load-export": exports.load_export,
    "bucket-sources": warehouse.bucket_sources,
    "restore": monitoring.restore_version,
}

AUDITS = {
    "audit-tables": audit.audit_tables,
    "audit-deliveries": audit.audit_deliveries,
}

STREAMS = {
    "decision-ingest": decision_streams.DecisionIngest,
    "latest-decision": decision_streams.LatestDecision,
    "hourly-scores": decision_streams.HourlyScores,
    "trailing-flag-rate": decision_streams.TrailingFlagRate,
    "rescoring-bursts": decision_streams.RescoringBursts,
    "weekly-confusion": loan_streams.WeeklyConfusion,
    "undecided-loans": loan_streams.UndecidedLoans,
    "missed-fraud-alerts": loan_streams.MissedFraudAlerts,
}

REPORTS = (
    scoring.scored_table,
    reports.weekly_report,
    reports.period_report,
    reports.baseline_report,
    reports.confirmed_label_report,
    reports.weekly_report_per_loan,
    reports.weekly_confusion,
    reports.label_cardinality,
    reports.single_class_weeks,
    reports.bucket_reports,
    reports.date_range_report,
    reports.seasoned_report,
    trends.period_report_lagged,
    trends.baseline_delta,
    trends.trailing_report,
    trends.degradation_alerts,
    trends.weekly_restatement,
    segments.segment_report,
    segments.segment_drilldown,
    segments.identity_tier_report,
    segments.weakest_slices,
    segments.repeat_borrower_report,
    segments.mix_adjusted_report,
    thresholds.roc_points,
    thresholds.threshold_sweep,
    thresholds.best_threshold_by_segment,
    thresholds.best_threshold_by_savings,
    thresholds.threshold_backtest,
    thresholds.recall_at_false_positive_budget,
    thresholds.score_decile_gains,
    thresholds.review_queue_capture,
    calibration.calibration_table,
    calibration.logistic_recalibration,
    calibration.isotonic_recalibration,
    versions.model_version_comparison,
    versions.auc_difference_test,
    drift.score_stability_weekly,
    drift.score_shift_distance,
    drift.population_mix_drift,
    labels.label_maturity_curve,
    labels.label_agreement,
    labels.hindsight_report,
    labels.matured_fraud_rate,
    labels.unlabelled_fraud_rate,
    casework.loan_fraud_reasons,
    casework.recall_by_fraud_reason,
    casework.top_missed_fraud,
    casework.missed_fraud_waves,
    casework.audit_sample,
    decisions.latest_decisions,
    decisions.first_decision_report,
    decisions.score_key_rollout,
    decisions.rescoring_flips,
    quality.data_freshness,
    quality.source_quality_checks,
    quality.scoring_coverage_funnel,
    estimates.approx_auc,
    estimates.approx_score_quantiles,
    estimates.approx_distinct_customers,
    estimates.bootstrap_intervals,
    learning.challenger_model,
    learning.drift_classifier,
    learning.missed_fraud_rules,
    custom.caller_query_scoring,
    history.states_at,
    monitoring.published_versions,
)

_OPTION_TYPES = {
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "int": int,
    "float": float,
    "str": str,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scorevigil").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    options.run(
        SparkSession.getActiveSession() or build_session(options.master, spark_conf),
        options,
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        "scorevigil", description="Monitor a binary fraud model with Spark."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; repeatable",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    for name, job in JOBS.items():
        _add_command(subparsers, name, job, _run_job).add_argument(
            "--output", required=True, help="where to write"
        )

    for name, job in AUDITS.items():
        command = _add_command(subparsers, name, job, _run_audit)
        command.add_argument(
            "--output",
            required=True,
            help="where to publish the list of unusable files",
        )

    report_parsers = subparsers.add_parser(
        "report", help="Compute a report."
    ).add_subparsers(required=True, metavar="name")
    for report in REPORTS:
        command = _add_command(
            report_parsers, report.__name__.replace("_", "-"), report, _run_report
        )
        command.add_argument(
            "--output",
            help=f"publish it in OUTPUT/{report.__name__}, instead of showing rows",
        )

    stream_parsers = subparsers.add_parser(
        "stream", help="Run a stream."
    ).add_subparsers(required=True, metavar="name")
    for name, job in STREAMS.items():
        command = _add_command(stream_parsers, name, job, _run_stream)
        command.add_argument(
            "--arrivals",
            required=True,
            help=f"holds the growing folders {', '.join(job.reads)}",
        )
        command.add_argument(
            "--every",
            help='poll at an interval such as "1 minute"; without it, stop when caught up',
        )
        command.add_argument("--files-per-batch", type=int)

    for name, job, handler, output_help in (
        (
            "import-loans",
            imports.import_loans,
            _run_report,
            "publish them in OUTPUT/import_loans",
        ),
        ("monitor-database", monitoring.monitor_database, _run_job, "where to write"),
    ):
        command = _add_command(subparsers, name, job, handler)
        command.add_argument(
            "--connection",
            required=True,
            type=Path,
            help='JSON: {"url": ..., "properties": {...}}',
        )
        command.add_argument("--output", required=True, help=output_help)
    return parser


def _add_command(
    subparsers, name: str, target: Callable, handler: Callable
) -> ArgumentParser:
    """Add a subcommand with options for the source, settings and other parameters in the target's signature."""
    description = inspect.getdoc(target)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(target=target, run=handler)
    for parameter in inspect.signature(target).parameters.values():
        if parameter.name == "source":
            command.add_argument(
                "--source",
                required=True,
                help="a folder of tables, or a catalog namespace",
            )
            command.add_argument("--source-format", choices=SOURCES, default="parquet")
        elif parameter.name == "settings":
            command.add_argument(
                "--model-start",
                type=date.fromisoformat,
                help=f"default: {DEFAULTS.model_start}",
            )
            command.add_argument(
                "--threshold", type=float, help=f"default: {DEFAULTS.threshold}"
            )
            command.add_argument(
                "--run-date", type=date.fromisoformat, help="default: today"
            )
            for setting in (
                "old_score_key",
                "new_score_key",
                "previous_model_key",
                "loan_zone",
            ):
                command.add_argument(
                    _to_cli_flag(setting), help=f"default: {getattr(DEFAULTS, setting)}"
                )
        elif parameter.name == "variant":
            command.add_argument("--variant", choices=VARIANTS)
        elif parameter.name != "output":
            _add_option(command, parameter)
    return command


def _add_option(command: ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter if its annotated type is supported."""
    sequence_prefix, type_name = re.match(
        r"(Sequence\[)?(\w+)", parameter.annotation
    ).groups()
    required = parameter.default is parameter.empty
    if type_name == "bool":
        command.add_argument(_to_cli_flag(parameter.name), action="store_true")
    elif type_name in _OPTION_TYPES:
        command.add_argument(
            _to_cli_flag(parameter.name),
            type=_OPTION_TYPES[type_name],
            nargs="+" if sequence_prefix else None,
            required=required,
            help=(
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            ),
        )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _call_target(spark: SparkSession, options: Namespace):
    """Call the command's function or class with the supplied options; omitted options use their defaults."""
    kwargs = {name: value for name, value in vars(options).items() if value is not None}
    kwargs["settings"] = Settings(
        **{
            field.name: kwargs[field.name]
            for field in fields(Settings)
            if field.name in kwargs
        }
    )
    if "variant" in kwargs:
        kwargs["variant"] = VARIANTS[options.variant]
    if "connection" in kwargs:
        kwargs["database"] = Database(**json.loads(options.connection.read_text()))
    if "source" in kwargs:
        kwargs["source"] = SOURCES[options.source_format](spark, options.source)
    target_params = inspect.signature(options.target).parameters
    return options.target(
        spark,
        **{name: value for name, value in kwargs.items() if name in target_params},
    )


def _run_job(spark: SparkSession, options: Namespace) -> None:
    _call_target(spark, options)
    print(f"wrote {options.output}")


def _run_audit(spark: SparkSession, options: Namespace) -> None:
    """Show findings by descending unusable file count. Exit non-zero if any file is unusable, so a scheduler stops."""
    findings: DataFrame = _call_target(spark, options)
    findings.orderBy("unusable_files", ascending=False).show(100, truncate=False)
    if unusable_count := findings.selectExpr("sum(unusable_files)").first()[0]:
        raise SystemExit(
            f"{unusable_count} unusable files are listed in {options.output}"
        )


def _run_report(spark: SparkSession, options: Namespace) -> None:
    report: DataFrame = _call_target(spark, options)
    if options.output:
        name = options.target.__name__
        Publication(spark, f"{options.output}/{name}").publish({name: report})
    else:
        report.show(100, truncate=False)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    job = _call_target(spark, options)
    streams = (
        read_file_stream(
            spark, name, f"{options.arrivals}/{name}", options.files_per_batch
        )
        for name in job.reads
    )
    job.start(*streams, every=options.every).awaitTermination()
