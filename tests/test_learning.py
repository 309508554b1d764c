"""Tests for trained models, evaluated on held-out loans."""

from __future__ import annotations

from statistics import mean

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from scorevigil import version5
from scorevigil.operators.learning import cross_fit, train_classifier
from scorevigil.operators.rules import (
    candidate_rules_expr,
    learn_rules,
    compute_quantile_cuts,
)
from scorevigil.plans.learning import missed_fraud_rules
from scorevigil.sources.tables import Tables
from tests.brute_force import auc_roc
from tests.compare import query_duckdb, assert_same_rows


def test_challenger_beats_champion_auc_on_out_of_time_loans(spark, data_dir):
    predictions = version5.challenger_model(spark, data_dir / "sf0.01").collect()
    champion_auc = auc_roc([(row.suspected_fraud, row.score_5) for row in predictions])
    assert (
        auc_roc([(row.suspected_fraud, row.challenger_score) for row in predictions])
        >= champion_auc + 0.01
    )


def test_challenger_scores_all_out_of_time_loans_without_label_leakage(spark, awkward):
    tables = Tables.in_folder(spark, awkward)
    first_loans = (
        tables.read("loans")
        .groupBy("customer_id")
        .agg({"created_date": "min"})
        .toDF("customer_id", "first")
    )
    new_customers = first_loans.filter("DATE(first) >= '2019-07-01'").drop("first")
    relabelled = tables.read("customer_fraud_reasons").unionByName(
        new_customers, allowMissingColumns=True
    )
    original, changed = (
        sorted(version5.challenger_model(spark, source).collect())
        for source in (tables, tables.replacing(customer_fraud_reasons=relabelled))
    )
    expected = query_duckdb(
        awkward,
        "SELECT loan_id FROM $scored_loans WHERE t >= '2019-07-01' ORDER BY loan_id",
    )
    assert [row.loan_id for row in original] == expected["loan_id"].to_pylist()
    assert all(0 <= row.challenger_score <= 1 for row in original)
    assert sum(row.suspected_fraud for row in changed) > sum(
        row.suspected_fraud for row in original
    )
    assert [row.challenger_score for row in changed] == pytest.approx(
        [row.challenger_score for row in original]
    )


def test_drift_classifier_separates_periods_and_is_calibrated(spark, data_dir):
    predictions = version5.drift_classifier(spark, data_dir / "sf0.01").collect()
    assert auc_roc([(row.is_recent, row.recent_chance) for row in predictions]) >= 0.6
    assert mean(row.recent_chance for row in predictions) == pytest.approx(
        mean(row.is_recent for row in predictions), abs=0.05
    )


def test_drift_classifier_scores_all_loans_in_both_periods(spark, awkward):
    predictions = version5.drift_classifier(spark, awkward)
    expected_sql = """
        SELECT loan_id, (t >= '2019-12-16')::INT AS is_recent, TRUE AS is_chance
        FROM $scored_loans WHERE t < '2018-11-14' OR t >= '2019-12-16' AND t < '2020-01-15'"""
    actual = predictions.selectExpr(
        "loan_id", "is_recent", "recent_chance BETWEEN 0 AND 1 AS is_chance"
    )
    assert_same_rows(actual, query_duckdb(awkward, expected_sql))


def test_cross_fitting_prevents_label_leakage(spark):
    df = spark.range(400).selectExpr(
        "id", "STRING(id) AS name", "INT(hash(id) > 0) AS label"
    )
    in_sample = train_classifier(df, "label", ["name"])(df, "chance")
    assert auc_roc(in_sample.select("label", "chance").collect()) > 0.95
    out_of_fold = cross_fit(df, "id", "label", ["name"], "chance")
    assert auc_roc(out_of_fold.select("label", "chance").collect()) == pytest.approx(
        0.5, abs=0.1
    )


@pytest.fixture
def observed_rows(spark):
    """Rows whose name perfectly predicts the label, from a session that has already used an Observation."""
    spark.range(1).observe(Observation(), count("*")).collect()
    return spark.range(200).selectExpr(
        "id", "STRING(id % 2) AS name", "INT(id % 2) AS label"
    )


def test_classifier_predicts_in_session_with_observed_metrics(observed_rows):
    predictions = train_classifier(observed_rows, "label", ["name"])(
        observed_rows, "chance"
    ).collect()
    assert len(predictions) == 200 and all(
        round(row.chance) == row.label for row in predictions
    )


def test_cross_fitting_works_in_session_with_observed_metrics(observed_rows):
    predictions = cross_fit(observed_rows, "id", "label", ["name"], "chance").collect()
    assert len(predictions) == 200 and all(
        round(row.chance) == row.label for row in predictions
    )


def test_classifier_predicts_smoothed_prior_for_single_class(spark):
    df = spark.range(8).selectExpr("STRING(NULL) AS name", "0 AS label")
    assert {
        row.chance
        for row in train_classifier(df, "label", ["name"])(df, "chance").collect()
    } == {0.1}


def test_learn_rules_recovers_injected_rules_as_valid_sql(spark):
    injected_rules = [
        "shop = 'o\\'hare' AND amount > 100",
        "shop IS NULL AND card = 'gift'",
    ]
    df = spark.range(2400).selectExpr(
        "array('o\\'hare', 'b', 'c', NULL)[id % 4] AS shop",
        "array('gift', 'x', 'y', 'z', NULL)[id % 5] AS card",
        "array(50, 500, NULL)[id % 3] AS amount",
        "1 AS row_count",
    )
    rules_expr = candidate_rules_expr(
        ["shop", "card"], {"amount": [100, 1000]}, max_conditions=3
    )
    cells = df.selectExpr(
        "*",
        f"IF({' OR '.join(injected_rules)}, 1, 0) AS targets",
        f"{rules_expr} AS rules",
    )
    assert learn_rules(cells, max_rules=5, min_targets=3) == injected_rules


def test_missed_fraud_rules_match_sql_counts_and_have_held_out_lift(spark, data_dir):
    rules = sorted(missed_fraud_rules(spark, data_dir / "sf0.1").collect())
    when_clauses = " ".join(f"WHEN {row.rule} THEN {row.rule_number}" for row in rules)
    expected_sql = f"""
        WITH tiers AS (
            SELECT customer_application_id,
                   CASE 1 WHEN max(risk_summary_identity_high) THEN 'high'
                          WHEN max(risk_summary_identity_medium) THEN 'medium'
                          WHEN max(risk_summary_identity_low) THEN 'low' END AS tier
            FROM identity_risk WHERE row_num_recent = 1 GROUP BY customer_application_id
        ), passed AS (
            SELECT *, coalesce(tier, 'none') AS identity_tier
            FROM $scored_loans LEFT JOIN tiers USING (customer_application_id) WHERE prediction = 0
        )
        SELECT CASE {when_clauses} END AS number, count(*), count(*) FILTER (suspected_fraud = 1)
        FROM passed WHERE number NOTNULL GROUP BY number ORDER BY number"""
    expected = [
        tuple(row.values())
        for row in query_duckdb(data_dir / "sf0.1", expected_sql).to_pylist()
    ]
    assert [
        (row.rule_number, row.passed_loans, row.missed_loans) for row in rules
    ] == expected
    assert 2 <= len(rules) <= 5
    assert all(row.held_out_lift > 1 for row in rules)


def test_rules_from_small_dataset_have_held_out_lift(spark, data_dir):
    rules = missed_fraud_rules(spark, data_dir / "sf0.01").collect()
    assert rules and all(row.held_out_lift > 1 for row in rules)


def test_cut_points_are_rounded_quantiles(spark):
    amounts = spark.range(1, 2001).selectExpr(
        "IF(id > 1000, NULL, id * 12.34) AS amount"
    )
    assert compute_quantile_cuts(amounts, "amount", [0.001, 0.1, 0.5, 0.9]) == [
        13,
        1300,
        6200,
        12000,
    ]


def test_recovers_rule_with_null_and_non_ascii_values(spark, awkward):
    tables = Tables.in_folder(spark, awkward)
    applications = tables.read("customer_applications").withColumnRenamed(
        "id", "customer_application_id"
    )
    loans = tables.read("loans").selectExpr(
        "* EXCEPT (customer_id)", "id AS customer_id"
    )
    fraud_predicate = (
        "partner = 'ñandú' AND payment_method IS NULL OR product_type = 'CARD'"
    )
    source = tables.replacing(
        loans=loans,
        customers=loans,
        customer_fraud_reasons=loans.join(
            applications, "customer_application_id"
        ).filter(fraud_predicate),
    )
    rules = sorted(missed_fraud_rules(spark, source, min_missed=1).collect())
    assert [row.rule for row in rules] == fraud_predicate.split(" OR ")[::-1]
    assert [row.fraud_rate for row in rules] == [1, 1]
    assert sum(row.share_of_missed for row in rules) == pytest.approx(1)


@pytest.mark.parametrize(
    "query", [version5.challenger_model, version5.drift_classifier, missed_fraud_rules]
)
def test_empty_tables_return_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
