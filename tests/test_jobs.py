"""Tests for batch job output, including reruns, interruptions and out-of-order input."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from scorevigil import cli
from scorevigil.config import OPERATIONAL, TRIAL
from scorevigil.jobs import backfill, extracts, scores
from scorevigil.sources.tables import Tables
from scorevigil.streaming.decisions import LatestDecision
from scorevigil.version5 import LAST_PUBLISHED, SETTINGS
from tests.compare import query_duckdb, assert_same_rows
from tests.lending import generate_edge_case_rows, write_file


def read_csv_output(output_dir: Path) -> list[list[str]]:
    (path,) = output_dir.glob("*.csv")
    return list(csv.reader(path.read_text().splitlines()))


def test_every_command_prints_help(capsys):
    report_commands = [
        f"report {report.__name__.replace('_', '-')}" for report in cli.REPORTS
    ]
    parser = cli.build_parser()
    for command in [
        *cli.JOBS,
        *cli.AUDITS,
        "import-loans",
        *report_commands,
        *(f"stream {name}" for name in cli.STREAMS),
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command.split(), "--help"])
        assert f"usage: scorevigil {command}" in capsys.readouterr().out


def test_stream_command_processes_available_data_and_exits(spark, tmp_path):
    decisions = generate_edge_case_rows(20)["fraud_decisions"]
    write_file(
        tmp_path / "in" / "fraud_decisions" / "first.parquet",
        "fraud_decisions",
        decisions,
    )
    cli.main(
        f"stream latest-decision --arrivals {tmp_path}/in --folder {tmp_path}/job".split()
    )
    application_ids = {
        row["customer_application_id"] for row in decisions if row["created_at"]
    } - {None}
    assert LatestDecision(spark, f"{tmp_path}/job").result().count() == len(
        application_ids
    )


def test_backfill_writes_no_rows_when_range_has_no_monday(spark, awkward, tmp_path):
    settings = replace(SETTINGS, run_date=date(2018, 9, 16))
    assert (
        backfill.backfill_period_reports(
            spark, awkward, str(tmp_path / "history"), settings
        ).count()
        == 0
    )


def test_extract_upsert_handles_out_of_order_and_duplicate_input(
    spark, awkward, tmp_path
):
    tables = Tables.in_folder(spark, awkward)
    first_batch = tables.read("loan_extracts").filter(
        "month(extracted_at) = 12 OR id % 2 = 1"
    )
    extracts.upsert_extracts(
        spark, tables.replacing(loan_extracts=first_batch), str(tmp_path)
    )
    merged = extracts.upsert_extracts(spark, tables, str(tmp_path))
    assert_same_rows(merged, query_duckdb(awkward, "FROM $loan_extract_upsert"))

    table = extracts.stored_loans(spark, str(tmp_path))
    extracts.merge_extracts(table, tables.read("loan_extracts"))
    assert table.written_in(table.next_version() - 1).count() == 0


def test_scored_loans_upsert_is_idempotent(spark, awkward, tmp_path):
    scores.upsert_scored_loans(spark, awkward, LAST_PUBLISHED, str(tmp_path))
    rerun_result = scores.upsert_scored_loans(
        spark, awkward, LAST_PUBLISHED, str(tmp_path)
    ).toArrow()
    assert_same_rows(rerun_result, query_duckdb(awkward, "FROM $scored_table_upsert"))
    assert set(rerun_result["outcome"].to_pylist()) == {
        "inserted",
        "updated",
        "deleted",
        "unchanged",
    }
    assert spark.read.parquet(f"{tmp_path}/2-changes").count() == 0


def test_score_export_overwrites_existing_table(spark, awkward, data_dir, tmp_path):
    scores.export_decision_scores(spark, data_dir / "sf0.001", str(tmp_path))
    exported = scores.export_decision_scores(spark, awkward, str(tmp_path))
    assert_same_rows(exported, query_duckdb(awkward, "FROM $decision_scores"))
