"""Tests for loan eligibility, decision matching and labels. Each case is one synthetic loan with its related rows."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

import pytest

from scorevigil.config import Settings
from scorevigil.operators import joins
from scorevigil.plans.decisions import latest_decisions
from scorevigil.plans.scoring import (
    scored_table,
    scored_table_by_processing_time,
    scored_table_operational,
)
from tests.brute_force import group_by
from tests.compare import records
from tests.lending import (
    NEW_KEY,
    PREVIOUS_KEY,
    make_score_document,
    to_utc,
    write_tables,
)

NOON = datetime(2019, 1, 10, 12)
LATER = to_utc(NOON) + timedelta(hours=1)
LATEST = LATER + timedelta(days=200)


@dataclass
class ScoringCase:
    expected: list[dict]
    decisions: list[tuple] = field(
        default_factory=lambda: [(LATER, make_score_document(0.1))]
    )
    time: datetime = NOON
    loan: dict = field(default_factory=dict)
    marked: bool | None = False
    reasons: int = 0
    logs: int = 0
    identity_ranks: tuple = ()


CASES = {
    "plain": ScoringCase(
        [{"score_5": 0.1, "prediction": 1, "issued": 1, "suspected_fraud": 0}]
    ),
    "Sunday night": ScoringCase(
        [{"created_week": date(2018, 12, 31)}], time=datetime(2019, 1, 6, 23, 59, 59)
    ),
    "unknown customer": ScoringCase([], loan={"customer_id": -1}),
    "no application": ScoringCase([], loan={"customer_application_id": None}),
    "at the model start": ScoringCase([], time=datetime(2018, 9, 15)),
    "rejected": ScoringCase([{"issued": 0}], loan={"status": "rejected"}),
    "no status": ScoringCase([{"issued": 0}], loan={"status": None}),
    "two reasons": ScoringCase(
        [{"suspected_fraud": 1, "high_confidence_fraud_indicator": 0}], reasons=2
    ),
    "two logs": ScoringCase(
        [{"suspected_fraud": 0, "high_confidence_fraud_indicator": 1}] * 2,
        logs=2,
        identity_ranks=(1, 1),
    ),
    "marked": ScoringCase([{"high_confidence_fraud_indicator": 1}], marked=True),
    "mark unknown": ScoringCase(
        [{"high_confidence_fraud_indicator": 0}], marked=None, identity_ranks=(2,)
    ),
    "decided just before": ScoringCase(
        [], [(to_utc(NOON) - timedelta(microseconds=1), make_score_document(0.1))]
    ),
    "decided at once": ScoringCase(
        [{"score_5": 0.1}], [(to_utc(NOON), make_score_document(0.1))]
    ),
    "rescored": ScoringCase(
        [{"score_5": 0.02, "prediction": 0}],
        [(LATEST, make_score_document(0.02)), (LATER, make_score_document(0.1))],
    ),
    "rescored without a score": ScoringCase(
        [],
        [
            (LATER, make_score_document(0.1)),
            (LATEST, make_score_document(previous=0.3)),
        ],
    ),
    "tied decisions": ScoringCase(
        [{"score_5": 0.2}],
        [(LATER, make_score_document(0.9)), (LATER, make_score_document(0.2))],
    ),
    "both keys": ScoringCase(
        [{"score_5": 0.01, "score_5_new": 0.9}],
        [(LATER, make_score_document(0.01, 0.9))],
    ),
    "quoted new key": ScoringCase(
        [{"score_5": 0.07, "score_5_old": None}],
        [(LATER, make_score_document(new="0.07"))],
    ),
    "NaN hides the new key": ScoringCase(
        [], [(LATER, make_score_document("NaN", 0.9))]
    ),
    "text does not hide it": ScoringCase(
        [{"score_5": 0.9}], [(LATER, make_score_document("timeout", 0.9))]
    ),
    "on the threshold": ScoringCase(
        [{"prediction": 0}],
        [(LATER, make_score_document(0.05))],
        loan={"amount_cents": -199},
    ),
    # Daylight saving time ends at 07:00 UTC, so the latest decision's local time (01:10) precedes the loan's.
    "repeated hour": ScoringCase(
        [{"score_5": 0.3}],
        [
            (datetime(2019, 11, 3, *utc_time), make_score_document(score))
            for utc_time, score in (((6, 35), 0.2), ((6, 45), 0.3), ((7, 10), 0.4))
        ],
        time=datetime(2019, 11, 3, 1, 30),
    ),
    "repeated hour, both qualify": ScoringCase(
        [{"score_5": 0.4}],
        [
            (datetime(2019, 11, 3, 6, 45), make_score_document(0.3)),
            (datetime(2019, 11, 3, 7, 10), make_score_document(0.4)),
        ],
        time=datetime(2019, 11, 3, 1, 5),
    ),
}
LOAN_IDS = {name: loan_id for loan_id, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    cases = list(enumerate(CASES.values()))
    timestamp_columns = ("created_date", "created_at", "loan_processing_start_time")
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        customers=[
            {"id": n, "high_confidence_fraud_indicator": case.marked}
            for n, case in cases
        ],
        customer_applications=[{"id": n} for n, _ in cases],
        loans=[
            {
                "id": n,
                "customer_application_id": n,
                "customer_id": n,
                "status": "current",
                "amount_cents": 199,
            }
            | dict.fromkeys(timestamp_columns, case.time)
            | case.loan
            for n, case in cases
        ],
        fraud_decisions=[
            {
                "id": 10 * n + k,
                "customer_application_id": n,
                "created_at": ts,
                "model_scores": scores_json,
                "loaded_at": ts,
            }
            for n, case in cases
            for k, (ts, scores_json) in enumerate(case.decisions)
        ]
        * 2,
        customer_fraud_reasons=[
            {"customer_id": n} for n, case in cases for _ in range(case.reasons)
        ],
        confirmed_fraud_logs=[
            {"id": 10 * n + k, "customer_id": n}
            for n, case in cases
            for k in range(case.logs)
        ],
        identity_risk=[
            {
                "customer_application_id": n,
                "row_num_recent": rank,
                "risk_summary_identity_high": 1,
            }
            for n, case in cases
            for rank in case.identity_ranks
        ],
    )


def group_by_case(df) -> dict[str, list[dict]]:
    rows_by_loan = group_by(records(df), lambda row: row["loan_id"])
    return {name: rows_by_loan.get(loan_id, []) for name, loan_id in LOAN_IDS.items()}


@pytest.fixture(scope="module")
def scored(spark, folder):
    return group_by_case(scored_table(spark, folder))


@pytest.mark.parametrize("name", CASES)
def test_scored_rows(scored, name):
    expected = CASES[name].expected
    assert len(scored[name]) == len(expected)
    assert [
        {column: row[column] for column in expected_row}
        for row, expected_row in zip(scored[name], expected)
    ] == expected


def test_identity_join_fans_out_with_fraud_logs_and_uses_only_rank_one(spark, folder):
    scored = group_by_case(scored_table_by_processing_time(spark, folder))
    assert [row["risk_summary_identity_high"] for row in scored["two logs"]] == [1] * 4
    assert [row["risk_summary_identity_high"] for row in scored["mark unknown"]] == [
        None
    ]


def test_loan_amount_is_truncated_toward_zero(spark, folder):
    scored = group_by_case(scored_table_operational(spark, folder))
    assert [
        scored[name][0]["loan_amount"] for name in ("plain", "on the threshold")
    ] == [1, -1]


def test_score_keys_and_threshold_are_configurable(spark, folder):
    settings = Settings(
        date(2018, 9, 14), 0.5, old_score_key=NEW_KEY, new_score_key=PREVIOUS_KEY
    )
    scored = group_by_case(scored_table(spark, folder, settings))
    predictions = {
        name: (rows[0]["score_5"], rows[0]["prediction"])
        for name, rows in scored.items()
        if rows
    }
    assert predictions == {
        "rescored without a score": (0.3, 0),
        "both keys": (0.9, 1),
        "quoted new key": (0.07, 0),
        "NaN hides the new key": (0.9, 1),
        "text does not hide it": (0.9, 1),
    }


def test_model_start_and_time_zone_are_configurable(spark, folder):
    scored = group_by_case(
        scored_table(
            spark, folder, Settings(model_start=date(2018, 9, 14), loan_zone="UTC")
        )
    )
    assert len(scored["at the model start"]) == len(scored["decided just before"]) == 1


def test_latest_decisions_count_distinct_qualifying_decisions(spark, folder):
    latest = group_by_case(latest_decisions(spark, folder))
    expected = {
        "no application": 0,
        "decided just before": 0,
        "unknown customer": 1,
        "rescored": 2,
        "repeated hour": 2,
    }
    assert {name: latest[name][0]["decision_count"] for name in expected} == expected
    assert latest["repeated hour"][0]["decided_at_local"] == datetime(
        2019, 11, 3, 1, 45
    )


def test_replicate_rows_handles_block_boundaries(spark):
    copies_by_id = {1: 1, 2: joins.COPIES_PER_BLOCK, 3: 2 * joins.COPIES_PER_BLOCK + 1}
    df = spark.createDataFrame(list(copies_by_id.items()), "id bigint, copies bigint")
    assert (
        dict(joins.replicate_rows(df, "copies", "id").groupBy("id").count().collect())
        == copies_by_id
    )
