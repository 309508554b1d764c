"""Compare streaming jobs with brute-force results under out-of-order input, duplicates and a mid-batch crash."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scorevigil.sinks import key_buckets
from scorevigil.sources.streams import read_file_stream
from scorevigil.storage import Folder
from scorevigil.streaming.decisions import (
    DecisionIngest,
    HourlyScores,
    LatestDecision,
    RescoringBursts,
    TrailingFlagRate,
)
from scorevigil.streaming.loans import (
    MissedFraudAlerts,
    UndecidedLoans,
    WeeklyConfusion,
)
from scorevigil.version5 import SETTINGS
from tests.brute_force import document_scores, group_by, model_score
from tests.compare import query_duckdb, assert_same_rows
from tests.lending import (
    generate_edge_case_rows,
    make_score_document,
    to_chicago,
    to_utc,
    write_file,
    write_tables,
)

APPLICATION_ID = "customer_application_id"
ROWS = generate_edge_case_rows()
DECISIONS = {
    row["id"]: row | {"score": model_score(row["model_scores"])}
    for row in ROWS["fraud_decisions"]
}.values()
DATED_DECISIONS = sorted(
    (row for row in DECISIONS if row["created_at"]),
    key=lambda row: (row["created_at"], row["id"]),
)
DECISIONS_BY_APPLICATION = group_by(
    (row for row in DATED_DECISIONS if row[APPLICATION_ID]),
    lambda row: row[APPLICATION_ID],
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a job over three micro-batches, injecting a crash just after the second batch commits its first table."""

    def crash_after_commit_marker(
        folder, name, text="", original_write=Folder.write_text
    ):
        original_write(folder, name, text)
        if name.startswith("1-"):
            raise OSError("made-up crash")

    def run_job(job_type, *source_args):
        def write_batch(batch_id):
            for table in job_type.reads:
                duplicate_rows = ROWS[table][:40]
                write_file(
                    tmp_path / table / f"{batch_id}.parquet",
                    table,
                    ROWS[table][batch_id::3] + duplicate_rows,
                )

        def resume():
            job = job_type(
                spark, str(tmp_path / "job"), *source_args, settings=SETTINGS
            )
            job.catch_up(
                *(
                    read_file_stream(
                        spark, name, str(tmp_path / name), files_per_batch=1
                    )
                    for name in job.reads
                )
            )
            return job

        write_batch(0)
        write_batch(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Folder, "write_text", crash_after_commit_marker)
            resume()
        write_batch(2)
        return resume()

    return run_job


def assert_result(job, expected: list[tuple]):
    actual = job.result().toArrow()
    assert_same_rows(actual, pa.table(list(zip(*expected)), schema=actual.schema))


def test_decision_ingest(run):
    def get_expected_outcome(row):
        quarantine_checks = {
            "no_application": row[APPLICATION_ID] is None,
            "no_time": row["created_at"] is None,
            "bad_document": document_scores(row["model_scores"]) is None,
        }
        prediction = None if row["score"] is None else int(row["score"] > 0.05)
        return prediction, next(
            (reason for reason, failed in quarantine_checks.items() if failed), None
        )

    job = run(DecisionIngest)
    assert_result(
        job,
        [
            (
                r["id"],
                r[APPLICATION_ID],
                r["created_at"],
                r["score"],
                *get_expected_outcome(r),
            )
            for r in DECISIONS
        ],
    )
    quarantined_documents = dict(
        job.quarantine.read().select("decision_id", "raw_document").collect()
    )
    assert quarantined_documents == {
        row["id"]: row["model_scores"]
        for row in DECISIONS
        if get_expected_outcome(row)[1]
    }


def test_latest_decision(run):
    latest_rows = [history[-1] for history in DECISIONS_BY_APPLICATION.values()]
    assert_result(
        run(LatestDecision),
        [
            (r[APPLICATION_ID], r["id"], r["created_at"], r["score"])
            for r in latest_rows
        ],
    )


def test_hourly_scores(run):
    expected = []
    for hour, rows in group_by(
        DATED_DECISIONS,
        lambda row: row["created_at"].replace(minute=0, second=0, microsecond=0),
    ).items():
        on_time_rows = [
            row
            for row in rows
            if row["loaded_at"] - row["created_at"] <= timedelta(hours=24)
        ]
        scores = [row["score"] for row in on_time_rows if row["score"] is not None]
        flagged_count = sum(score > 0.05 for score in scores)
        mean_score = mean(scores) if scores else None
        expected.append(
            (
                hour,
                len(on_time_rows),
                len(scores),
                flagged_count,
                mean_score,
                len(rows) - len(on_time_rows),
            )
        )
    assert_result(run(HourlyScores), expected)


def test_trailing_flag_rate(run, awkward):
    partners = {row["id"]: row["partner"] for row in ROWS["customer_applications"]}
    windowed_scores = [
        (
            partners[row[APPLICATION_ID]],
            row["created_at"].date() + timedelta(days),
            row["score"],
        )
        for row in DATED_DECISIONS
        if row["score"] is not None and row[APPLICATION_ID] in partners
        for days in range(1, 31)
    ]
    expected = [
        (
            *window_key,
            len(rows),
            mean(score > 0.05 for *_, score in rows),
            mean(score for *_, score in rows),
        )
        for window_key, rows in group_by(windowed_scores, lambda row: row[:2]).items()
    ]
    assert_result(run(TrailingFlagRate, awkward), expected)


def test_rescoring_bursts(run):
    expected = []
    for application_id, history in DECISIONS_BY_APPLICATION.items():
        bursts = []
        for event_time in (row["created_at"] for row in history):
            if not bursts or event_time - bursts[-1][-1] >= timedelta(minutes=5):
                bursts.append([])
            bursts[-1].append(event_time)
        expected += [
            (application_id, burst[0], burst[-1], len(burst))
            for burst in bursts
            if len(burst) >= 3
        ]
    assert_result(run(RescoringBursts), expected)


def test_undecided_loans(run):
    def has_timely_decision(loan):
        delays = (
            to_chicago(row["created_at"]) - loan["created_date"]
            for row in DECISIONS_BY_APPLICATION.get(loan[APPLICATION_ID], [])
        )
        return any(timedelta(0) <= delay <= timedelta(days=1) for delay in delays)

    dated_loans = [loan for loan in ROWS["loans"] if loan["created_date"]]
    due_loans = [
        loan
        for loan in dated_loans
        if datetime(2018, 9, 15) < loan["created_date"] < datetime(2020, 1, 14)
    ]
    expected = [
        (loan["id"], loan[APPLICATION_ID], loan["created_date"])
        for loan in due_loans
        if not has_timely_decision(loan)
    ]
    assert_result(run(UndecidedLoans), expected)


def test_weekly_confusion_converges_to_batch_report(run, awkward):
    expected_sql = """
        SELECT created_week, true_positives, false_positives, false_negatives, true_negatives, precision, recall
        FROM $weekly_confusion JOIN $weekly_report USING (created_week)"""
    assert_same_rows(
        run(WeeklyConfusion, awkward).result(), query_duckdb(awkward, expected_sql)
    )


def test_weekly_confusion_reads_input_once_and_skips_invalid_rows(spark, tmp_path):
    def make_decision(
        decision_id, application_id, scores, created_at=to_utc(datetime(2019, 6, 3, 13))
    ):
        return {
            "id": decision_id,
            APPLICATION_ID: application_id,
            "created_at": created_at,
            "model_scores": scores,
        }

    noon = datetime(2019, 6, 3, 12)
    id_rows = [{"id": i} for i in (1, 2, 3)]
    loans = [
        row
        | {
            APPLICATION_ID: row["id"],
            "customer_id": 4 - row["id"],
            "created_date": noon,
        }
        for row in id_rows
    ]
    source = write_tables(
        tmp_path / "source",
        loans=loans,
        customer_applications=id_rows,
        customers=id_rows,
    )
    # The malformed document and the conflicting duplicate of a decision ID are synthetic cases for this test.
    duplicate_rows = [make_decision(1, 1, make_score_document(0.9))] * 2 + [
        make_decision(2, 2, make_score_document(0.9)),
        make_decision(2, 2, "~damaged"),
    ]
    invalid_rows = [
        make_decision(4, None, make_score_document(0.9)),
        make_decision(5, 3, make_score_document(0.9), created_at=None),
    ]
    batches = [
        (
            [
                *duplicate_rows,
                make_decision(3, 3, make_score_document(0.01)),
                *invalid_rows,
            ],
            [1, 1, None, 99],
            (0, 1, 1, 0),
        ),
        ([], [3, 1], (1, 0, 1, 0)),
        ([], [], (1, 0, 1, 0)),
        ([make_decision(6, 3, None)], [], (1, 0, 0, 0)),
    ]
    job = WeeklyConfusion(spark, f"{tmp_path}/job", source)
    for batch_id, (decisions, customer_ids, expected_counts) in enumerate(batches):
        for table, rows in zip(
            job.reads,
            (decisions, [{"customer_id": customer_id} for customer_id in customer_ids]),
        ):
            write_file(tmp_path / table / f"{batch_id}.parquet", table, rows)
        query = job.start(
            *(
                read_file_stream(spark, table, f"{tmp_path}/{table}")
                for table in job.reads
            )
        )
        query.awaitTermination()
        assert [row[:5] for row in job.result().collect()] == [
            (noon.date(), *expected_counts)
        ]
        assert query.lastProgress["numInputRows"] == len(decisions) + len(customer_ids)


def test_weekly_confusion_buckets_loans_and_state_without_recounting(
    run, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_buckets, "BUCKET_ROWS", 256)
    monkeypatch.delattr(key_buckets, "cached")
    columns = [
        "created_week",
        "true_positives",
        "false_positives",
        "false_negatives",
        "true_negatives",
    ]
    expected = query_duckdb(
        awkward, f"SELECT {', '.join(columns)} FROM $weekly_confusion"
    )
    assert_same_rows(run(WeeklyConfusion, awkward).result().select(*columns), expected)
    assert (
        len({bucket.parents[1] for bucket in tmp_path.glob("job/loans*/*/bucket=*")})
        == 3
    )


def test_missed_fraud_alerts(run, awkward):
    missed_fraud = query_duckdb(
        awkward,
        "FROM $scored_loans WHERE issued = 1 AND prediction = 0 AND suspected_fraud = 1",
    )
    expected = [
        (
            customer_id,
            loans[0]["first_reason_at"],
            len(loans),
            sum(loan["loan_amount"] or 0 for loan in loans),
        )
        for customer_id, loans in group_by(
            missed_fraud.to_pylist(), lambda loan: loan["customer_id"]
        ).items()
    ]
    assert_result(run(MissedFraudAlerts, awkward), expected)


def test_resume_rejects_changed_job_type_or_config(spark, tmp_path):
    write_file(
        tmp_path / "in" / "first.parquet",
        "fraud_decisions",
        ROWS["fraud_decisions"][:10],
    )
    decisions_df = read_file_stream(spark, "fraud_decisions", str(tmp_path / "in"))
    folder = str(tmp_path / "job")
    HourlyScores(spark, folder).catch_up(decisions_df)
    HourlyScores(spark, folder, settings=SETTINGS).catch_up(decisions_df)
    for incompatible_job in (
        HourlyScores(spark, folder, settings=replace(SETTINGS, threshold=0.1)),
        HourlyScores(spark, folder, late_after_hours=1),
        LatestDecision(spark, folder),
    ):
        with pytest.raises(ValueError, match="start in a new folder"):
            incompatible_job.catch_up(decisions_df)


def test_resume_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    write_file(
        tmp_path / "in" / "first.parquet",
        "fraud_decisions",
        ROWS["fraud_decisions"][:10],
    )
    (tmp_path / "job" / "latest").mkdir(parents=True)
    with pytest.raises(ValueError, match="no checkpoint"):
        LatestDecision(spark, f"{tmp_path}/job").catch_up(
            read_file_stream(spark, "fraud_decisions", f"{tmp_path}/in")
        )


def test_loan_matches_decision_from_earlier_batch(spark, tmp_path):
    noon = datetime(2019, 6, 3, 12)
    decisions = [
        {
            "id": i,
            APPLICATION_ID: i,
            "created_at": to_utc(noon + delay),
            "loaded_at": noon,
        }
        for i, delay in enumerate(
            [timedelta(0), timedelta(days=1), timedelta(days=1, microseconds=1)]
        )
    ]
    loans = [{"id": i, APPLICATION_ID: i, "created_date": noon} for i in range(3)]
    job = UndecidedLoans(spark, f"{tmp_path}/job", settings=SETTINGS)
    for batch_id, batch in enumerate([([], decisions), (loans, [])]):
        for table, rows in zip(job.reads, batch):
            write_file(tmp_path / table / f"{batch_id}.parquet", table, rows)
        job.catch_up(
            *(
                read_file_stream(spark, table, f"{tmp_path}/{table}")
                for table in job.reads
            )
        )
    assert_result(job, [(2, 2, noon)])


@pytest.mark.parametrize(
    ("job_type", "column"),
    [
        (DecisionIngest, "model_scores"),
        (LatestDecision, "model_scores"),
        (LatestDecision, APPLICATION_ID),
    ],
)
def test_missing_required_column_fails_batch_before_commit(
    spark, tmp_path, job_type, column
):
    def ingest_batch(batch_id, missing_column):
        path = tmp_path / "in" / f"{batch_id}.parquet"
        write_file(path, "fraud_decisions", ROWS["fraud_decisions"][batch_id:100:2])
        pq.write_table(pq.read_table(path).drop_columns(missing_column), path)
        job.catch_up(read_file_stream(spark, "fraud_decisions", str(tmp_path / "in")))

    job = job_type(spark, str(tmp_path / "job"))
    ingest_batch(0, missing_column="loaded_at")
    expected = job.result().toArrow()
    with pytest.raises(StreamingQueryException, match=f"has no column {column}"):
        ingest_batch(1, missing_column=column)
    assert_same_rows(job.result(), expected)


def test_late_decision_merges_sessions_across_midnight(spark, tmp_path):
    midnight = datetime(2019, 6, 3)
    job = RescoringBursts(spark, f"{tmp_path}/job")
    for batch_id, offsets in enumerate([[-3000, -3, 5], [1]]):
        rows = [
            {
                "id": offset,
                APPLICATION_ID: 1,
                "created_at": midnight + timedelta(minutes=offset),
            }
            for offset in offsets
        ]
        write_file(tmp_path / "in" / f"{batch_id}.parquet", "fraud_decisions", rows)
        job.catch_up(read_file_stream(spark, "fraud_decisions", f"{tmp_path}/in"))
    assert_result(
        job, [(1, midnight - timedelta(minutes=3), midnight + timedelta(minutes=5), 3)]
    )


def test_rescoring_bursts_updates_state_once_per_batch_without_changelog(
    spark, tmp_path
):
    start = datetime(2019, 6, 3)
    job = RescoringBursts(spark, f"{tmp_path}/job")
    for batch_id, offsets in enumerate([range(0, 10, 2), range(1, 10, 2)]):
        rows = [
            {
                "id": offset,
                APPLICATION_ID: 1,
                "created_at": start + timedelta(minutes=offset),
            }
            for offset in offsets
        ]
        write_file(tmp_path / "in" / f"{batch_id}.parquet", "fraud_decisions", rows)
        query = job.start(read_file_stream(spark, "fraud_decisions", f"{tmp_path}/in"))
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] == 5
    assert_result(job, [(1, start, start + timedelta(minutes=9), 10)])
    assert not list(tmp_path.glob("job/checkpoint/state/**/*.changelog"))


@pytest.mark.parametrize("bucket_rows", [1, 1000])
def test_sessions_are_written_without_count_pass_for_any_batch(
    spark, tmp_path, monkeypatch, bucket_rows
):
    def make_decision(minute):
        return {
            "id": minute,
            APPLICATION_ID: 1,
            "created_at": start + timedelta(minutes=minute),
        }

    monkeypatch.setattr(key_buckets, "BUCKET_ROWS", bucket_rows)
    monkeypatch.delattr(key_buckets, "cached")
    start = datetime(2019, 6, 3)
    job = RescoringBursts(spark, f"{tmp_path}/job")
    invalid_rows = [
        make_decision(1) | {APPLICATION_ID: None},
        make_decision(2) | {"created_at": None},
    ]
    for batch_id, rows in enumerate(
        [
            invalid_rows,
            map(make_decision, [0, 8, 8]),
            [],
            [make_decision(0)],
            [make_decision(4)],
        ]
    ):
        write_file(
            tmp_path / "in" / f"{batch_id}.parquet", "fraud_decisions", list(rows)
        )
        job.catch_up(read_file_stream(spark, "fraud_decisions", f"{tmp_path}/in"))
    assert_result(job, [(1, start, start + timedelta(minutes=8), 3)])
