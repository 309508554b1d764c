"""Tests for the metrics evaluator and period reports, checked against hand-computed values and brute force."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from scorevigil import config
from scorevigil.config import STANDARD_METRICS, Roles, Settings
from scorevigil.operators.metrics import (
    evaluate,
    evaluate_custom_aggregates,
    with_prediction,
)
from scorevigil.operators.periods import (
    evaluate_by_bucket,
    evaluate_by_period,
    transpose_period_metrics,
    resolve_periods,
)
from scorevigil.operators.running import range_partition_rows, running_totals
from scorevigil.sources.tables import MissingColumnError
from tests import brute_force
from tests.compare import records

ROLES = Roles(label="y", score="s", time="t", amount="a")
SETTINGS = Settings(model_start=date(2024, 1, 1), run_date=date(2024, 4, 30))
METRICS = (*STANDARD_METRICS, "fraudrate_dollar", "fraudmissed_rate")

# Synthetic loans: time, label, score, amount.
LOANS = [
    ("2024-01-02 09:00:00", 1, 0.90, 1000),
    ("2024-01-03 09:00:00", 0, 0.40, 2000),
    ("2024-01-04 09:00:00", 1, 0.40, 3000),
    ("2024-01-05 09:00:00", 0, 0.10, 4000),
    ("2024-01-06 09:00:00", 1, 0.05, 5000),
    ("2024-01-07 12:00:00", 0, 0.02, 6000),
    ("2024-01-07 23:59:59", 0, 0.01, 7000),
    ("2024-01-31 12:00:00", 0, 0.20, 1500),
    ("2024-02-01 00:00:00", 0, 0.03, 2500),
    ("2024-03-01 00:00:00", 1, 0.60, 800),
    ("2024-03-02 10:00:00", 1, 0.04, None),
    ("2024-03-28 10:00:00", 0, 0.01, 900),
    ("2024-03-31 00:00:00", 1, 0.03, 1100),
    ("2024-04-15 00:00:00", 1, 0.70, 1200),
    ("2024-04-16 10:00:00", 0, 0.80, 1300),
    ("2024-04-17 10:00:00", 0, 0.02, 1400),
    ("2024-04-30 00:00:00", 0, 0.01, 1600),
    ("2024-04-18 10:00:00", 1, None, 9999),
    ("2024-04-19 10:00:00", 1, float("nan"), 9999),
    (None, 1, 0.5, 9999),
]
EXPECTED_WEEKLY_METRICS = {
    "2024-01-01": (
        0.5,
        2 / 3,
        4 / 7,
        0.755556,
        0.791667,
        3 / 7,
        0.268571,
        0.5,
        5000,
        55.555556,
        0.321429,
        1 / 7,
    ),
    "2024-01-29": (0, 0, 0, None, None, 0, 0.115, 0.5, 0, None, 0, 0),
    "2024-02-26": (1, 0.5, 2 / 3, 1, None, 1, 0.32, None, 0, 0, 1, 0.5),
    "2024-03-25": (0, 0, 0, 1, 1, 0.5, 0.02, 0, 1100, 100, 0.55, 0.5),
    "2024-04-15": (0.5, 1, 2 / 3, 0.5, 0.5, 1 / 3, 0.506667, 0.5, 0, 0, 0.307692, 0),
    "2024-04-29": (0, 0, 0, None, None, 0, 0.01, 0, 0, None, 0, 0),
}
EXPECTED_PERIOD_METRICS = {
    "last": (
        0.5,
        0.5,
        0.5,
        0.583333,
        0.5,
        0.5,
        0.3875,
        0.5,
        1100,
        47.826087,
        0.46,
        0.25,
    ),
    "previous": (1, 0.5, 2 / 3, 1, 1, 2 / 3, 0.216667, 0, 0, 0, 0.470588, 1 / 3),
    "overall": (
        2 / 3,
        0.5,
        4 / 7,
        0.645833,
        0.775,
        4 / 9,
        0.248889,
        0.2,
        1100,
        35.483871,
        0.287037,
        2 / 9,
    ),
    "first": (
        0.4,
        2 / 3,
        0.5,
        0.722222,
        0.766667,
        0.375,
        0.26,
        0.6,
        5000,
        55.555556,
        0.305085,
        0.125,
    ),
    "second": (1, 1, 1, 1, 1, 0.5, 0.315, 0, 0, 0, 0.242424, 0),
    "launch": (
        0.4,
        2 / 3,
        0.5,
        0.722222,
        0.805556,
        1 / 3,
        0.234444,
        0.5,
        5000,
        55.555556,
        0.28125,
        1 / 9,
    ),
    "short launch": EXPECTED_WEEKLY_METRICS["2024-01-01"],
    "trial launch": (
        0.5,
        0.75,
        0.6,
        0.830357,
        0.854167,
        0.4,
        0.271,
        0.5,
        5000,
        51.020408,
        0.29878,
        0.1,
    ),
}


@pytest.fixture(scope="module")
def loans(spark):
    rows = [
        (t and datetime.fromisoformat(t), y, s, a and Decimal(a))
        for t, y, s, a in LOANS
    ]
    return with_prediction(
        spark.createDataFrame(
            rows, "t timestamp_ntz, y int, s double, a decimal(18,2)"
        ),
        "s",
        0.05,
    )


def assert_metrics_match(report, expected):
    actual = {str(key): tuple(values) for key, *values in report.collect()}
    assert actual == {
        key: pytest.approx(values, abs=1e-6) for key, values in expected.items()
    }


def test_weekly_metrics(loans):
    assert_metrics_match(
        evaluate_by_bucket(loans, "monday", "week", METRICS, ROLES),
        EXPECTED_WEEKLY_METRICS,
    )


def test_period_metrics(loans):
    periods = {
        "last": config.LAST_30_DAYS,
        "previous": config.PREVIOUS_30_DAYS,
        "overall": config.AFTER_FIRST_30_DAYS,
        "first": config.FIRST_30_DAYS,
        "second": config.SECOND_30_DAYS,
        "launch": config.LAUNCH,
        "short launch": config.OPERATIONAL.baseline,
        "trial launch": config.TRIAL.baseline,
    }
    assert_metrics_match(
        evaluate_by_period(
            *resolve_periods(loans, periods, SETTINGS, ROLES), METRICS, ROLES
        ),
        EXPECTED_PERIOD_METRICS,
    )


def test_operational_periods_exclude_start_boundary(loans):
    counts = evaluate_by_period(
        *resolve_periods(loans, config.OPERATIONAL.periods, SETTINGS, ROLES),
        ["row_count"],
        ROLES,
    )
    assert dict(counts.collect()) == {
        "current_values": 3,
        "initial_values": 8,
        "prev30_values": 2,
    }


def test_empty_period_returns_null_column(loans):
    df, periods = resolve_periods(
        loans,
        config.STANDARD.periods,
        replace(SETTINGS, run_date=date(2025, 1, 1)),
        ROLES,
    )
    report = transpose_period_metrics(
        evaluate_by_period(df, periods, roles=ROLES), periods, STANDARD_METRICS
    ).collect()
    assert len(report) == 10
    assert {(row.current_values, row.prev30_values) for row in report} == {(None, None)}
    assert None not in [row.initial_values for row in report]


def test_run_date_defaults_to_today():
    before = date.today()
    as_of = Settings().as_of
    after = date.today()
    assert before <= as_of <= after


@pytest.mark.parametrize(
    "bad",
    [
        {"model_start": "2018-09-15"},
        {"run_date": datetime(2020, 1, 15, 12)},
        {"threshold": float("nan")},
    ],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises((TypeError, ValueError), match=next(iter(bad))):
        Settings(**bad)


def test_empty_input_returns_single_row_of_null_metrics(loans):
    report = evaluate(loans.filter("y > 1"), [], ["row_count", *METRICS], ROLES)
    assert [tuple(row) for row in report.collect()] == [(0, *[None] * len(METRICS))]


scores = (
    st.sampled_from([-1.0, -0.0, 0.0, 0.05, 0.5, 1.0])
    | st.floats(0, 1)
    | st.floats(-1e100, 1e100)
)
weighted_cases = st.lists(
    st.tuples(st.integers(0, 1), scores, st.integers(1, 3)), min_size=1, max_size=25
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    groups=st.lists(weighted_cases, min_size=8, max_size=20),
    partitions=st.integers(1, 5),
)
def test_ranking_metrics_match_brute_force(spark, groups, partitions):
    rows = [
        (group_id or None, y, s, weight)
        for group_id, cases in enumerate(groups)
        for y, s, weight in cases
    ]
    df = spark.createDataFrame(
        rows, "`the group` int, y int, s double, w int"
    ).repartition(partitions)
    df = df.selectExpr(
        "*", "1 AS a", "0 AS prediction", "explode(array(1, -1)) AS sign"
    )
    signed = df.withColumn("s", expr("s * sign"))
    report = evaluate(
        signed,
        ["the group", "sign"],
        ["row_count", "auc_roc", "auc_pr"],
        replace(ROLES, weight="w"),
    )
    actual = {
        (group_id or 0, sign): values for group_id, sign, *values in report.collect()
    }
    assert len(actual) == 2 * len(groups)
    for (group_id, sign), values in actual.items():
        cases = [
            (y, s * sign) for y, s, weight in groups[group_id] for _ in range(weight)
        ]
        assert values == pytest.approx(
            [len(cases), brute_force.auc_roc(cases), brute_force.auc_pr(cases)],
            abs=1e-12,
        )


def test_large_weights_and_amounts_do_not_overflow(spark):
    rows = [
        (1, 0.9, 0, 2**62, 10**12),
        (1, 0.1, 0, 2**62, 10**12),
        (0, 0.5, 0, 1, 10**12),
    ]
    df = spark.createDataFrame(
        rows, "y int, s double, prediction int, a bigint, w bigint"
    )
    report = evaluate(
        df, [], ["auc_roc", "fraudmissed_dollar"], replace(ROLES, weight="w")
    )
    assert tuple(report.first()) == (0.5, float(2**63 * 10**12))


@pytest.mark.parametrize("label", ["2", "NULL", "0.5"])
def test_rejects_non_binary_labels(loans, label):
    invalid_loans = loans.withColumn("y", expr(f"IF(s = 0.9, {label}, y)"))
    with pytest.raises(
        PySparkException, match="the label column y must hold only 0 and 1"
    ):
        evaluate(invalid_loans, [], ["recall"], ROLES).collect()


def test_missing_role_column_error_includes_column_name(loans):
    with pytest.raises(MissingColumnError, match="has no column truth"):
        evaluate(loans, roles=replace(ROLES, label="truth"))


def test_unknown_metric_error_includes_metric_name(loans):
    with pytest.raises(ValueError, match="unknown metric accuracy"):
        evaluate(loans, [], ["recall", "accuracy"], ROLES)


def test_custom_evaluator_receives_exact_distribution(loans):
    def count_false_positives_at_full_recall(curve):
        return {
            "alarms_to_catch_all": F.max(
                when(curve.fraud_rows > 0, curve.clean_rows_through)
            )
        }

    assert records(
        evaluate_custom_aggregates(
            loans, [], count_false_positives_at_full_recall, ROLES
        )
    ) == [{"alarms_to_catch_all": 5}]


@pytest.mark.parametrize("running_counts", [True, False])
def test_custom_evaluator_receives_rows_and_weights(spark, running_counts):
    def build_issuance_metrics(df):
        return {
            "issued_share": F.sum(df.issued * df.weight) / F.sum(df.weight),
            "largest_missed": F.max(when((df.y == 1) & (df.prediction == 0), df.a)),
        }

    rows = [
        ("w", 1, 0.05, 700, 1, 3),
        ("w", 1, 0.05, 200, 0, 1),
        ("w", 1, 0.9, 900, 0, 1),
        (None, 0, 0.01, 50, 1, 2),
    ]
    input_df = spark.createDataFrame(
        rows, "week string, y int, s double, a int, issued int, copies int"
    )
    scored = with_prediction(input_df, "s", 0.05)
    roles = replace(ROLES, weight="copies")
    actual = evaluate_custom_aggregates(
        scored, ["week"], build_issuance_metrics, roles, running_counts
    )
    assert set(map(tuple, actual.collect())) == {("w", 3 / 5, 700), (None, 1, None)}


@pytest.mark.parametrize("band", ["0", "position", "position DIV 7", "slice"])
def test_running_totals_are_independent_of_bucketing(spark, band):
    df = spark.range(300).selectExpr(
        "nullif(id % 3, 0) AS key", "id * id % 50 AS position", "id AS amount"
    )
    result = running_totals(
        range_partition_rows(df, "key", "position"),
        ["key"],
        ["position"],
        band,
        {"amount": "amount"},
    )
    for key, rows in brute_force.group_by(
        sorted(result.collect(), key=lambda r: r.position), lambda r: r.key
    ).items():
        ids = range(key or 0, 300, 3)
        sums = [
            sum(n for n in ids if n * n % 50 == position)
            for position in sorted({n * n % 50 for n in ids})
        ]
        assert [row.amount_through for row in rows] == list(accumulate(sums))
        assert {row.amount_total for row in rows} == {sum(ids)}
