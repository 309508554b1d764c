"""Reports that measure and adjust for label delay, since fraud labels arrive weeks after loan creation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, LAUNCH, Roles, Settings
from scorevigil.functions.scores import RISK_BAND_EDGES, count_edges_below
from scorevigil.functions.sql import exact_product, literal, named_columns
from scorevigil.functions.times import start_of_day
from scorevigil.operators.metrics import evaluate
from scorevigil.operators.periods import pivot_metrics, with_time_bucket
from scorevigil.plans.scoring import HIGH_CONFIDENCE, LABEL, LABEL_TIME, scored_loans
from scorevigil.sources.tables import Source
from scorevigil.storage import snapshot

_BISECTION_STEPS = 50


def label_maturity_curve(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    horizons: Sequence[int] = (7, 14, 30, 64, 90, 180),
) -> DataFrame:
    """Compute each monthly cohort's fraud rate and precision using the labels available at each horizon.

    Horizons are in days since loan creation. A loan is included only if it has reached that age by the run date.
    """
    loan_horizons_df = (
        with_time_bucket(
            scored_loans(spark, source, settings, LABEL_TIME), "created_month", "month"
        )
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, horizons))})) AS horizon_days"
        )
        .selectExpr("*", "created_date + horizon_days * INTERVAL '1' DAY AS deadline")
        .filter(f"deadline <= {start_of_day(settings.as_of)}")
        .selectExpr("*", f"IF({LABEL_TIME} <= deadline, 1, 0) AS known")
    )
    metrics = ["row_count", "fraud_rows", "fraud_rate", "precision"]
    curve_df = evaluate(
        loan_horizons_df,
        ["created_month", "horizon_days"],
        metrics,
        Roles(label="known"),
    )
    return curve_df.withColumnsRenamed(
        {"row_count": "loan_count", "fraud_rows": "known_fraud"}
    )


def label_agreement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the monthly contingency table and Cohen's kappa for the suspected and high-confidence fraud labels."""
    loans_df = with_time_bucket(
        scored_loans(spark, source, settings, LABEL, HIGH_CONFIDENCE),
        "created_month",
        "month",
    )
    contingency_df = loans_df.groupBy("created_month").agg(
        *named_columns(
            both_labels=f"count_if({LABEL} = 1 AND {HIGH_CONFIDENCE} = 1)",
            suspected_only=f"count_if({LABEL} = 1 AND {HIGH_CONFIDENCE} = 0)",
            high_confidence_only=f"count_if({LABEL} = 0 AND {HIGH_CONFIDENCE} = 1)",
            neither_label=f"count_if({LABEL} = 0 AND {HIGH_CONFIDENCE} = 0)",
        )
    )
    kappa = """try_divide(
        2 * (DOUBLE(both_labels) * neither_label - DOUBLE(suspected_only) * high_confidence_only),
        DOUBLE(both_labels + suspected_only) * (suspected_only + neither_label)
            + DOUBLE(both_labels + high_confidence_only) * (high_confidence_only + neither_label)
    )"""
    return contingency_df.selectExpr("*", f"{kappa} AS kappa")


def hindsight_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare monthly metrics with and without the loans that were already labelled as fraud when scored.

    Reports use a loan's latest decision, however late it was made. If the model's inputs reflect a recorded
    fraud reason, label leakage inflates its performance; the ``_blind`` metrics exclude those loans.
    """
    loans_df = with_time_bucket(
        scored_loans(spark, source, settings, LABEL, LABEL_TIME),
        "created_month",
        "month",
    )
    views_expr = (
        f"IF({LABEL_TIME} <= decided_at_local, array('all'), array('all', 'blind'))"
    )
    metrics_by_alias = {"loans": "row_count", "recall": "recall", "auc_roc": "auc_roc"}
    exploded_df = loans_df.selectExpr("*", f"explode({views_expr}) AS view")
    monthly_df = evaluate(
        exploded_df, ["created_month", "view"], list(metrics_by_alias.values())
    )
    return pivot_metrics(
        monthly_df, "created_month", "view", ["all", "blind"], metrics_by_alias
    ).fillna(0, "loans_blind")


def matured_fraud_rate(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    mature_weeks: int = 26,
) -> DataFrame:
    """Project each weekly cohort's fraud rate at an age of ``mature_weeks``.

    Uses the chain-ladder method: known fraud is assumed to grow from one age to the next by the
    development factor observed across all cohorts older than that age.
    """
    known_at_age = f"least(greatest(datediff({LABEL_TIME}, created_week) DIV 7 + 1, 1), {mature_weeks + 1})"
    label_delay_counts_df = (
        scored_loans(spark, source, settings, LABEL_TIME)
        .selectExpr(
            "created_week",
            f"INT(least(datediff({literal(settings.as_of)}, created_week) DIV 7, {mature_weeks})) AS age_weeks",
            f"IF({LABEL_TIME} IS NULL, NULL, {known_at_age}) AS known_at_age",
        )
        .filter("age_weeks >= 1")
        .groupBy("created_week", "age_weeks", "known_at_age")
        .agg(*named_columns(loans="count(*)"))
    )
    development_triangle_df = (
        label_delay_counts_df.selectExpr(
            "*", f"explode(sequence(1, {mature_weeks})) AS age"
        )
        .groupBy("created_week", "age_weeks", "age")
        .agg(
            *named_columns(
                loan_count="sum(loans)",
                known="sum(IF(known_at_age <= age, loans, 0))",
                known_next="sum(IF(known_at_age <= age + 1, loans, 0))",
            )
        )
    )
    sum_older_cohorts = "sum(IF(age_weeks > age, {}, 0)) OVER (PARTITION BY age)".format
    development_factor = f"coalesce(try_divide({sum_older_cohorts('known_next')}, {sum_older_cohorts('known')}), 1)"
    known_fraud = "max(IF(age = age_weeks, known, NULL))"
    cumulative_factor = "exp(sum(IF(age >= age_weeks, ln(factor), 0)))"
    return (
        development_triangle_df.selectExpr("*", f"{development_factor} AS factor")
        .groupBy("created_week", "age_weeks", "loan_count")
        .agg(
            *named_columns(
                known_fraud=known_fraud,
                projected_rate=f"{known_fraud} * {cumulative_factor} / loan_count",
            )
        )
    )


def unlabelled_fraud_rate(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    edges: Sequence[float] = RISK_BAND_EDGES,
) -> DataFrame:
    """Estimate each week's fraud rate from its scores alone, alongside the rate observed from labels so far.

    The week's score band distribution is modelled as a mixture of the launch period's fraud and non-fraud
    distributions. The estimate is the maximum likelihood mixture weight, or null if the week's bands
    do not distinguish the two classes.
    """
    in_launch_period = LAUNCH.dates(settings).holds("created_date")
    counts_df = snapshot(
        scored_loans(spark, source, settings, LABEL)
        .selectExpr("*", f"{count_edges_below('score_5', edges)} AS band")
        .groupBy("created_week", "band")
        .agg(
            *named_columns(
                loans="count(*)",
                frauds=f"sum({LABEL})",
                launch_fraud=f"count_if({in_launch_period} AND {LABEL} = 1)",
                launch_clean=f"count_if({in_launch_period} AND {LABEL} = 0)",
            )
        )
    )
    # Apply Laplace (add-one) smoothing per class so that no band has zero probability.
    baseline_totals = counts_df.selectExpr(
        "sum(launch_fraud)", "sum(launch_clean)"
    ).first()
    fraud_total, clean_total = (
        str((total or 0) + len(edges) + 1) for total in baseline_totals
    )
    # Scale each band's fraud and non-fraud shares to a common denominator so that equal shares compare equal.
    bands_df = counts_df.selectExpr(
        "*",
        f"DOUBLE({exact_product('sum(launch_fraud) OVER (PARTITION BY band) + 1', clean_total)}) AS fraud",
        f"DOUBLE({exact_product('sum(launch_clean) OVER (PARTITION BY band) + 1', fraud_total)}) AS clean",
    )
    weekly_df = bands_df.groupBy("created_week").agg(
        *named_columns(
            loan_count="sum(loans)",
            observed_rate="sum(frauds) / sum(loans)",
            informative="bool_or(fraud != clean)",
            bands="sort_array(collect_list(struct(loans, fraud, clean)))",
        )
    )
    # The log-likelihood is concave, so bisection on the sign of its gradient finds the maximum.
    gradient_expr = """aggregate(bands, 0D, (total, band) ->
        total + band.loans * (band.fraud - band.clean) / (rate * band.fraud + (1 - rate) * band.clean))"""
    mle_expr = f"aggregate(sequence(2, {_BISECTION_STEPS}), 0.5D, (rate, step) -> rate + signum({gradient_expr}) / pow(2, step))"
    return weekly_df.selectExpr(
        "created_week",
        "loan_count",
        f"IF(informative, round({mle_expr}, 12), NULL) AS estimated_rate",
        "observed_rate",
    )
