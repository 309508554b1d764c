"""Tests for loan history validity intervals, checked against recomputing each loan's state at every event time."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest

from scorevigil.config import Settings
from scorevigil.jobs.history import record_history, states_at
from scorevigil.operators.timelines import with_earlier_maxima, with_next_time
from scorevigil.plans.history import loan_history
from tests import plain_loans
from tests.compare import physical_plan
from tests.lending import make_score_document, to_utc, write_tables


def reference_validity_intervals() -> list[tuple]:
    intervals = []
    reasons = [
        reason
        for reason in plain_loans.TABLES["customer_fraud_reasons"]
        if reason.created_at
    ]
    for loan in plain_loans.get_monitored_loans():
        if loan.fate in ("no_application", "no_customer"):
            continue
        label_times = [
            reason.created_at
            for reason in reasons
            if reason.customer_id == loan.customer_id
        ]

        def get_state(as_of, loan=loan, label_times=label_times):
            score = next(
                (
                    decision.score
                    for decision in reversed(loan.decisions)
                    if decision.loaded_at <= as_of
                ),
                None,
            )
            return score is not None and (
                score,
                int(score > 0.05),
                int(any(time <= as_of for time in label_times)),
            )

        event_times = sorted(
            {
                max(time, loan.time)
                for time in [
                    *label_times,
                    *(decision.loaded_at for decision in loan.decisions),
                ]
            }
        )
        changes = [
            (next(times), state) for state, times in groupby(event_times, get_state)
        ]
        intervals += [
            (loan.id, start, end, *state)
            for (start, state), (end, _) in pairwise([*changes, (None, None)])
            if state
        ]
    return sorted(intervals)


@pytest.fixture(scope="module")
def recorded(spark, awkward, data_dir, tmp_path_factory):
    """Overwrite an existing history table and return its location and validity intervals."""
    location = str(tmp_path_factory.mktemp("history"))
    record_history(spark, data_dir / "sf0.001", location, Settings(threshold=0.5))
    return location, sorted(
        map(tuple, record_history(spark, awkward, location).collect())
    )


def test_validity_intervals_match_reference(recorded):
    assert recorded[1] == reference_validity_intervals()


def test_point_in_time_query_needs_only_history_table(spark, recorded):
    location, intervals = recorded
    boundary = next(end for _, _, end, *_ in intervals if end)
    for as_of in (
        boundary,
        boundary - timedelta(microseconds=1),
        datetime(2019, 12, 1),
        datetime(2030, 1, 1),
    ):
        states = states_at(spark, location, as_of)
        expected = [
            (loan_id, start, *rest)
            for loan_id, start, end, *rest in intervals
            if start <= as_of < (end or datetime.max)
        ]
        assert sorted(map(tuple, states.collect())) == expected != []
    assert "PartitionFilters: [isnotnull(end_month" in physical_plan(states)


def test_history_handles_late_duplicate_and_unscored_decisions(spark, tmp_path):
    def day(number: int) -> datetime:
        return datetime(2019, 5, number)

    # Each decision is (created day, loaded day, score).
    decisions = [
        (3, 3, 0.01),
        (2, 4, 0.9),
        (5, 5, 0.01),
        (7, 7, None),
        (8, 9, 0.7),
        *[(9, 9, 0.01)] * 2,
        (12, 12, 0.2),
    ]
    source = write_tables(
        tmp_path,
        loans=[
            {
                "id": 1,
                "customer_application_id": 1,
                "customer_id": 1,
                "created_date": day(1),
            }
        ],
        customers=[{"id": 1}],
        customer_applications=[{"id": 1}],
        customer_fraud_reasons=[
            {"customer_id": 1, "created_at": time} for time in (None, day(12), day(20))
        ],
        fraud_decisions=[
            {
                "id": created_day,
                "customer_application_id": 1,
                "model_scores": make_score_document(score),
            }
            | {"created_at": to_utc(day(created_day)), "loaded_at": day(loaded_day)}
            for created_day, loaded_day, score in decisions
        ],
    )
    assert sorted(loan_history(spark, source).collect()) == [
        (1, day(3), day(7), 0.01, 0, 0),
        (1, day(9), day(12), 0.01, 0, 0),
        (1, day(12), None, 0.2, 1, 1),
    ]


def test_timeline_across_partitions_matches_single_window(spark):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 12)
    rows = [
        (rng.choice([5, 5, 6, time]), time, rng.choice([None, rng.randrange(time + 1)]))
        for time in range(900)
    ]
    df = session.createDataFrame(rows, "key int, time int, value int")
    actual = with_next_time(
        with_earlier_maxima(df, "key", "time", ["value"]), "key", "time", "next"
    )
    window = "PARTITION BY key ORDER BY time"
    preceding_max = (
        f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    assert sorted(actual.collect()) == sorted(
        df.selectExpr("*", preceding_max, f"lead(time) OVER ({window})").collect()
    )
