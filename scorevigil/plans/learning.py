"""Diagnostic models: a challenger model, a drift classifier and rule mining for missed fraud."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, LAST_30_DAYS, LAUNCH, Settings
from scorevigil.functions.scores import log_odds
from scorevigil.functions.sql import dollar_total, literal, named_columns
from scorevigil.functions.times import start_of_day
from scorevigil.operators.decisions import APPLICATION_ID
from scorevigil.operators.joins import skew_safe_join
from scorevigil.operators.learning import cross_fit, train_classifier
from scorevigil.operators.rules import (
    bucketize_expr,
    candidate_rules_expr,
    assign_first_matching_rule,
    learn_rules,
    compute_quantile_cuts,
)
from scorevigil.plans.scoring import (
    IDENTITY_COLUMNS,
    IDENTITY_TIER,
    LABEL,
    PARTNER,
    PREVIOUS_SCORE,
    scored_loans,
)
from scorevigil.sources.schemas import IDENTITY_FLAGS
from scorevigil.sources.tables import Source, Tables, open_tables
from scorevigil.storage import snapshot

CATEGORICAL_FEATURES = ("state", "payment_method", "product_type", PARTNER)

# Loan amount quantiles used as candidate split points for rules.
AMOUNT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)

# Log odds of a typical score (about 0.05), used to centre the features and impute missing scores.
_TYPICAL_LOG_ODDS = -3


def challenger_model(
    spark: SparkSession,
    source: Source,
    trained_before: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a challenger model on loans created before ``trained_before`` and score loans from that date onward.

    The features are both model versions' scores, the loan's amount and categorical attributes, and the latest
    identity check. Any gain in ranking performance over ``score_5`` reflects signal the monitored model does not use.
    """
    tables = open_tables(spark, source)
    loans_df = _with_identity_tier(
        scored_loans(spark, tables, settings, LABEL, PARTNER, PREVIOUS_SCORE), tables
    )
    features = {
        **_loan_features("score_5", "score_4"),
        "identity_tier": "identity_tier",
    }
    in_training_period = f"created_date < {start_of_day(trained_before)}"
    loans_df = snapshot(
        loans_df.select(
            "loan_id",
            LABEL,
            "score_5",
            *named_columns(is_earlier=in_training_period, **features),
        )
    )
    predict = train_classifier(loans_df.filter("is_earlier"), LABEL, list(features))
    predictions_df = predict(loans_df.filter("NOT is_earlier"), "challenger_score")
    return predictions_df.select("loan_id", LABEL, "score_5", "challenger_score")


def drift_classifier(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, seed: int = 0
) -> DataFrame:
    """Predict the probability that a loan is recent, for each loan from the launch period or the last 30 days.

    All predictions are out-of-fold. Better separation between the periods indicates more population
    drift, and the highest probabilities identify the loans least similar to those at launch.
    """
    in_launch_period, is_recent = (
        period.dates(settings).holds("created_date")
        for period in (LAUNCH, LAST_30_DAYS)
    )
    features = _loan_features("score_5")
    loans_df = scored_loans(spark, source, settings, PARTNER).filter(
        f"{in_launch_period} OR {is_recent}"
    )
    loans_df = snapshot(
        loans_df.select(
            "loan_id", *named_columns(is_recent=f"INT({is_recent})", **features)
        )
    )
    predictions_df = cross_fit(
        loans_df, "loan_id", "is_recent", list(features), "recent_chance", seed=seed
    )
    return predictions_df.select("loan_id", "is_recent", "recent_chance")


def missed_fraud_rules(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    max_rules: int = 5,
    max_conditions: int = 3,
    min_missed: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Learn a short list of rules that identify fraud among the loans the model did not flag.

    Each loan is assigned to the first rule it matches. ``lift`` is a rule's fraud rate divided by
    that of all unflagged loans. A random 25% of the loans is held out from rule selection, and
    ``held_out_lift`` is the lift on that holdout set, which shows whether a rule generalises.
    """
    tables = open_tables(spark, source)
    unflagged_df = scored_loans(spark, tables, settings, LABEL, PARTNER).filter(
        "prediction = 0"
    )
    cells_df = snapshot(
        _aggregate_rule_cells(
            _with_identity_tier(unflagged_df, tables), max_conditions, seed
        )
    )
    rules = learn_rules(cells_df.filter("NOT held_out"), max_rules, min_missed)

    fraud_rate = "try_divide(sum(targets), sum(row_count))"
    held_out_rate = (
        "try_divide(sum(IF(held_out, targets, 0)), sum(IF(held_out, row_count, 0)))"
    )
    overall_stats = cells_df.selectExpr(
        "sum(targets)", fraud_rate, held_out_rate
    ).first()
    total_missed, overall_rate, overall_held_out_rate = (
        literal(float(value or 0)) for value in overall_stats
    )
    return (
        assign_first_matching_rule(cells_df, rules)
        .groupBy("rule_number", "rule")
        .agg(
            *named_columns(
                passed_loans="sum(row_count)",
                missed_loans="sum(targets)",
                missed_amount=dollar_total("missed_amount"),
                share_of_missed=f"try_divide(sum(targets), {total_missed})",
                fraud_rate=fraud_rate,
                lift=f"try_divide({fraud_rate}, {overall_rate})",
                held_out_lift=f"try_divide({held_out_rate}, {overall_held_out_rate})",
            )
        )
    )


def _aggregate_rule_cells(
    loans_df: DataFrame, max_conditions: int, seed: int
) -> DataFrame:
    """Aggregate loans by categorical features, amount bucket and holdout flag, and add each cell's candidate rules."""
    categorical_cols = [PARTNER, "product_type", "payment_method", "identity_tier"]
    held_out_cols = named_columns(
        held_out=f"pmod(xxhash64({int(seed)}L, loan_id), 4) = 0"
    )
    loans_df = snapshot(
        loans_df.select(*categorical_cols, "loan_amount", LABEL, *held_out_cols)
    )
    cut_points = compute_quantile_cuts(
        loans_df.filter("NOT held_out"), "loan_amount", AMOUNT_QUANTILES
    )
    cell_aggs = named_columns(
        row_count="count(*)",
        targets=f"sum({LABEL})",
        missed_amount=f"sum({LABEL} * loan_amount)",
    )
    grouped_loans = loans_df.groupBy(
        *categorical_cols,
        "held_out",
        *named_columns(amount=bucketize_expr("loan_amount", cut_points)),
    )
    cells_df = grouped_loans.agg(*cell_aggs).withColumnRenamed("amount", "loan_amount")
    return cells_df.select(
        "*",
        *named_columns(
            rules=candidate_rules_expr(
                categorical_cols, {"loan_amount": cut_points}, max_conditions
            )
        ),
    )


def _loan_features(*score_cols: str) -> dict[str, str]:
    """Map feature names to SQL expressions. Scores outside (0, 1) are invalid and treated as missing."""
    features = {name: name for name in CATEGORICAL_FEATURES}
    features["amount_class"] = "STRING(floor(log2(loan_amount)))"
    for score_col in score_cols:
        is_valid_score = f"{score_col} > 0 AND {score_col} < 1"
        features[f"{score_col}_log_odds"] = (
            f"IF({is_valid_score}, {log_odds(score_col)} - ({_TYPICAL_LOG_ODDS}), 0)"
        )
        features[f"{score_col}_missing"] = f"IF({is_valid_score}, 0, 1)"
    return features


def _with_identity_tier(loans_df: DataFrame, tables: Tables) -> DataFrame:
    """Add the highest-risk ``identity_tier`` from the application's latest checks, without duplicating loan rows."""
    latest_checks_df = tables.read("identity_risk", *IDENTITY_COLUMNS).filter(
        "row_num_recent = 1"
    )
    flags_df = latest_checks_df.groupBy(APPLICATION_ID).agg(
        *named_columns(**{flag: f"max(INT({flag} = 1))" for flag in IDENTITY_FLAGS})
    )
    return skew_safe_join(loans_df, flags_df, APPLICATION_ID, "left").selectExpr(
        "*", f"{IDENTITY_TIER} AS identity_tier"
    )
