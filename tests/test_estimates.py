"""Tests for fits, samples and estimates with no SQL equivalent, checked against brute force or their error bounds."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime
from fractions import Fraction
from itertools import accumulate, groupby
from statistics import median

import numpy as np
import pytest

from scorevigil.config import Roles
from scorevigil.operators.binned import binned_aucs
from scorevigil.operators.bootstrap import bootstrap
from scorevigil.operators.calibration import fit_isotonic, fit_logistic
from scorevigil.operators.raking import rake
from scorevigil.operators.sampling import stratified_sample
from scorevigil.plans import calibration, casework, estimates, labels
from tests import brute_force
from tests.brute_force import group_by
from tests.compare import query_duckdb, assert_same_rows, records

ROLES = Roles(label="y", score="s", amount=None)


@pytest.fixture(scope="module")
def loans(awkward):
    return query_duckdb(awkward, "FROM $scored_loans").to_pylist()


def make_scored_df(spark, cases):
    df = spark.createDataFrame(cases, "key string, y int, s double")
    return df.selectExpr("*", "INT(s > 0.5) AS prediction")


def assert_is_likelihood_maximum(fit, cases):
    """Assert a zero gradient, which identifies the unique maximum of the strictly concave penalised log-likelihood."""
    gradient = np.array([0 - fit["intercept"], 1 - fit["slope"]])
    for label, score in cases:
        probability = min(max(score, 0.000001), 0.999999)
        logit = math.log(probability / (1 - probability))
        gradient += (
            label - 1 / (1 + math.exp(-fit["intercept"] - fit["slope"] * logit))
        ) * np.array([1, logit])
    assert gradient == pytest.approx([0, 0], abs=1e-7)


def reference_isotonic_steps(cases) -> list[tuple]:
    """Compute isotonic regression steps using the max-min formula.

    A score's fitted rate is the max over start indices of the min over end indices of the mean label,
    across all ranges that contain the score.
    """
    cases_by_score = group_by(cases, lambda case: case[1])
    scores = sorted(cases_by_score)
    counts = [0, *accumulate(len(cases_by_score[score]) for score in scores)]
    frauds = [
        0,
        *accumulate(
            sum(label for label, _ in cases_by_score[score]) for score in scores
        ),
    ]
    rates = [Fraction(0)] * len(scores)
    for start in range(len(scores)):
        min_rate = Fraction(1)
        for end in reversed(range(start, len(scores))):
            min_rate = min(
                min_rate,
                Fraction(
                    frauds[end + 1] - frauds[start], counts[end + 1] - counts[start]
                ),
            )
            rates[end] = max(rates[end], min_rate)
    steps = [
        list(indices) for _, indices in groupby(range(len(scores)), rates.__getitem__)
    ]
    return [
        (
            number,
            scores[step[0]],
            scores[step[-1]],
            counts[step[-1] + 1] - counts[step[0]],
            frauds[step[-1] + 1] - frauds[step[0]],
        )
        for number, step in enumerate(steps, 1)
    ]


def test_logistic_recalibration(spark, awkward, loans):
    loans_by_product = group_by(loans, lambda loan: loan["product_type"])
    fits = {
        fit["product_type"]: fit
        for fit in records(calibration.logistic_recalibration(spark, awkward))
    }
    assert fits.keys() == loans_by_product.keys()
    for product, fit in fits.items():
        assert fit["loan_count"] == len(loans_by_product[product])
        assert_is_likelihood_maximum(
            fit,
            [
                (loan["suspected_fraud"], loan["score_5"])
                for loan in loans_by_product[product]
            ],
        )


def test_logistic_fits_converge_on_degenerate_groups(spark):
    rng = random.Random(2)
    groups = {
        "one confident mistake": [(1, -1.0)],
        "many confident mistakes": [(1, 0.0)] * 500 + [(0, 1.0)] * 500,
        "one class": [(0, 0.9)] * 50,
        "separable": [
            (int(score > 0.5), score)
            for score in (0.45 + rng.random() / 10 for _ in range(3000))
        ],
    }
    df = make_scored_df(
        spark, [(key, *case) for key, cases in groups.items() for case in cases]
    )
    fits = records(fit_logistic(df, ["key"], "s", "y"))
    assert len(fits) == len(groups)
    for fit in fits:
        assert_is_likelihood_maximum(fit, groups[fit["key"]])


def test_isotonic_recalibration(spark, awkward, loans):
    expected = reference_isotonic_steps(
        [(loan["suspected_fraud"], loan["score_5"]) for loan in loans]
    )
    actual = sorted(
        map(tuple, calibration.isotonic_recalibration(spark, awkward).collect())
    )
    assert actual == [(*step, step[4] / step[3]) for step in expected]


def test_isotonic_multilevel_merge_matches_reference(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    cases = [
        (int(rng.random() < score), score)
        for score in (rng.randrange(200) / 200 for _ in range(1500))
    ]
    steps = fit_isotonic(
        make_scored_df(session, [("", *case) for case in cases]), "s", "y", fan_in=2
    )
    assert sorted(map(tuple, steps.collect())) == reference_isotonic_steps(cases)


def test_unlabelled_fraud_rate_maximises_likelihood(spark, awkward, loans):
    def get_score_bin(loan):
        return bisect_left([0.01, 0.02, 0.05, 0.1, 0.2, 0.5], loan["score_5"])

    launch_counts = Counter(
        (loan["suspected_fraud"], get_score_bin(loan))
        for loan in loans
        if loan["t"] < datetime(2018, 11, 14)
    )
    clean, fraud = (
        np.array([launch_counts[label, score_bin] + 1 for score_bin in range(7)])
        for label in (0, 1)
    )
    rates = np.linspace(0, 1, 20001)[:, None]
    log_probs = np.log(rates * fraud / fraud.sum() + (1 - rates) * clean / clean.sum())
    loans_by_week = group_by(loans, lambda loan: loan["created_week"])
    actual = labels.unlabelled_fraud_rate(spark, awkward).collect()
    assert len(actual) == len(loans_by_week)
    for week, loan_count, estimated_rate, observed_rate in actual:
        mle_rate = rates[
            np.argmax(
                log_probs
                @ np.bincount(
                    list(map(get_score_bin, loans_by_week[week])), minlength=7
                )
            ),
            0,
        ]
        assert estimated_rate == pytest.approx(mle_rate, abs=1e-4)
        assert (
            observed_rate
            == sum(loan["suspected_fraud"] for loan in loans_by_week[week]) / loan_count
        )


def test_raking_matches_twenty_row_level_iterations(spark):
    rng = random.Random(3)
    categories = [["a\0x", "a\0y", "a", None], ["x", "X", None]]
    sample = [tuple(map(rng.choice, categories)) for _ in range(25)] + [
        ("only now", "x")
    ]
    target = [tuple(map(rng.choice, categories)) for _ in range(60)] + [
        ("a", "only then")
    ]
    weights = [1.0] * len(sample)
    for dim in [0, 1] * 20:
        target_totals, totals = Counter(row[dim] for row in target), Counter()
        for row, weight in zip(sample, weights):
            totals[row[dim]] += weight
        weights = [
            weight and weight * target_totals[row[dim]] / totals[row[dim]]
            for row, weight in zip(sample, weights)
        ]
    counts = [
        (*cell, sample.count(cell), target.count(cell)) for cell in {*sample, *target}
    ]
    cells = spark.createDataFrame(
        counts, "kind string, way string, sample_rows bigint, target_rows bigint"
    )
    actual = {
        (kind, way): weight
        for kind, way, weight in rake(cells, ["kind", "way"]).collect()
    }
    assert (
        actual == pytest.approx(dict(zip(sample, weights)), rel=1e-12)
        and actual["only now", "x"] == 0
    )


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_approximate_aucs_are_within_error_bounds(spark, awkward, data_dir, tables):
    source_dir = awkward if tables == "awkward" else data_dir / "sf0.01"
    expected_sql = """
        WITH cases AS (
            SELECT *, struct_pack(name) AS g
            FROM (SELECT *, unnest([year(t) || '-Q' || quarter(t), 'all']) AS name FROM $scored_rows)
        )
        SELECT name, row_count, round(row_count * fraud_rate), auc_roc, auc_pr FROM $group_metrics"""
    expected = [
        tuple(row.values())
        for row in query_duckdb(source_dir, expected_sql).to_pylist()
    ]
    assert sorted(map(tuple, estimates.approx_auc(spark, source_dir).collect())) == [
        (*counts, pytest.approx(roc, abs=0.005), pytest.approx(pr, abs=0.02))
        for *counts, roc, pr in sorted(expected)
    ]


def test_binned_aucs_are_exact_when_scores_share_a_bin(spark):
    groups = {
        None: [(int(i >= 90), 0.3 + i / 1e9) for i in range(100)],
        "clean": [(0, 0.1), (0, 0.2)],
        "fraud": [(1, -1.0), (1, 7.0)],
        "tied": [(1, 0.05), (0, 0.05), (0, 0.01)],
    }
    df = make_scored_df(
        spark, [(key, *case) for key, cases in groups.items() for case in cases]
    )
    actual = {
        row.key: (row.auc_roc, row.auc_pr)
        for row in binned_aucs(df, ["key"], ROLES).collect()
    }
    assert actual == {
        key: (brute_force.auc_roc(cases), brute_force.auc_pr(cases))
        for key, cases in groups.items()
    }


def test_approximate_quantiles_are_observed_scores_within_rank_tolerance(
    spark, awkward
):
    scores_sql = "SELECT *, date_trunc('week', created_at)::DATE AS week FROM $decision_scores WHERE created_at NOTNULL"
    groups = group_by(
        query_duckdb(awkward, scores_sql).to_pylist(),
        lambda row: (row["model_key"], row["week"]),
    )
    actual = estimates.approx_score_quantiles(spark, awkward).collect()
    assert len(actual) == len(groups)
    for key, week, count, min_score, max_score, *quantiles in actual:
        scores = sorted(row["score"] for row in groups[key, week])
        assert (count, min_score, max_score) == (len(scores), scores[0], scores[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(scores, value) + 1
            max_rank = bisect_right(scores, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approximate_distinct_customers(spark, awkward, loans):
    actual = estimates.approx_distinct_customers(spark, awkward).collect()
    assert len(actual) == 2 * len({loan["created_month"] for loan in loans})
    for month, span, loan_count, *approx_counts in actual:
        scored = [
            x
            for x in loans
            if x["created_month"] == month
            or (span == "to_date" and x["created_month"] < month)
        ]
        flagged = [loan for loan in scored if loan["prediction"]]
        false_positives = [loan for loan in flagged if not loan["suspected_fraud"]]
        exact_counts = [
            len({loan["customer_id"] for loan in subset})
            for subset in (scored, flagged, false_positives)
        ]
        assert loan_count == len(scored)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_bootstrap_intervals_contain_point_estimates(spark, awkward, loans):
    loans_by_quarter = group_by(
        loans, lambda loan: (loan["t"].year, (loan["t"].month - 1) // 3 * 3 + 1)
    )
    actual = estimates.bootstrap_intervals(spark, awkward).collect()
    assert len(actual) == 2 * len(loans_by_quarter)
    for quarter, metric, estimate, lower, upper in actual:
        rows = loans_by_quarter[quarter.year, quarter.month]
        expected = {
            "auc_roc": brute_force.auc_roc(
                [(loan["suspected_fraud"], loan["score_5"]) for loan in rows]
            ),
            "recall": np.mean(
                [loan["prediction"] for loan in rows if loan["suspected_fraud"]]
            ),
        }
        assert estimate == pytest.approx(expected[metric])
        assert 0 <= lower < estimate < upper <= 1


def test_bootstrap_in_blocks_matches_normal_approximation_and_ignores_row_order(spark):
    rng = np.random.default_rng(4)
    fraud = rng.normal(0.6, 0.2, 300).round(2)
    clean = rng.normal(0.4, 0.2, 900).round(2)
    cases = (
        [(None, 1, float(s)) for s in fraud]
        + [(None, 0, float(s)) for s in clean]
        + [("one class", 1, 0.5)]
    )
    actual = bootstrap(
        make_scored_df(spark, cases), ["key"], ROLES, seed=9, block_size=40
    ).toArrow()
    assert_same_rows(
        bootstrap(
            make_scored_df(spark, cases[::-1]).repartition(3),
            ["key"],
            ROLES,
            seed=9,
            block_size=40,
        ),
        actual,
    )

    concordance = (fraud[:, None] > clean) + (fraud[:, None] == clean) / 2
    std_errors = {
        "recall": math.sqrt(np.var(fraud > 0.5) / 300),
        "auc_roc": math.sqrt(
            concordance.mean(axis=1).var(ddof=1) / 300
            + concordance.mean(axis=0).var(ddof=1) / 900
        ),
    }
    assert actual["key"].to_pylist() == [None, None]
    for row in actual.to_pylist():
        z_scores = [
            (row[bound] - row["estimate"]) / std_errors[row["metric"]]
            for bound in ("lower_bound", "upper_bound")
        ]
        assert z_scores == pytest.approx([-1.96, 1.96], abs=0.5)


def test_audit_sample_covers_every_stratum(spark, awkward, loans):
    def get_stratum(loan):
        return loan["created_month"], loan["suspected_fraud"], loan["prediction"]

    population = group_by(loans, get_stratum)
    sample = group_by(
        records(casework.audit_sample(spark, awkward, size=8)), get_stratum
    )
    assert sample.keys() == population.keys()
    for key, sampled_rows in sample.items():
        size = min(8, len(population[key]))
        assert sorted(row["draw_number"] for row in sampled_rows) == list(
            range(1, size + 1)
        )
        assert (
            len(
                {row["loan_id"] for row in sampled_rows}
                & {loan["loan_id"] for loan in population[key]}
            )
            == size
        )
        assert sum(row["weight"] for row in sampled_rows) == pytest.approx(
            len(population[key])
        )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    def sample_ids(df, seed):
        return sorted(
            row.id
            for row in stratified_sample(df, ["stratum"], "id", 250, seed).collect()
        )

    df = spark.range(40_000).selectExpr("id", "nullif(id % 4, 0) AS stratum")
    ids = sample_ids(df, 1)
    assert ids == sample_ids(df.orderBy("id", ascending=False), 1) != sample_ids(df, 2)
    assert len(ids) == 1000 and median(ids) == pytest.approx(20_000, rel=0.1)


@pytest.mark.parametrize(
    "query",
    [
        calibration.logistic_recalibration,
        calibration.isotonic_recalibration,
        labels.unlabelled_fraud_rate,
        estimates.approx_auc,
        estimates.approx_score_quantiles,
        estimates.approx_distinct_customers,
        estimates.bootstrap_intervals,
        casework.audit_sample,
    ],
)
def test_empty_tables_return_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
