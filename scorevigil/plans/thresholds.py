"""Threshold analysis: ROC curves, threshold sweeps, false positive budgets, gains and review capacity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, WEIGHTED_BY_COPIES, Settings
from scorevigil.functions.scores import count_edges_below
from scorevigil.functions.sql import dollar_total, exact_ratio, literal, named_columns
from scorevigil.functions.times import bucket_start
from scorevigil.operators.metrics import (
    METRIC_EXPRS,
    evaluate,
    aggregate_totals,
    compute_metrics_from_totals,
    build_score_curve,
)
from scorevigil.operators.periods import with_time_bucket
from scorevigil.operators.running import (
    range_partition_rows,
    running_totals_by_score,
    running_totals,
)
from scorevigil.plans.scoring import COPIES, LABEL, LABEL_TIME, PARTNER, scored_loans
from scorevigil.sources.tables import Source
from scorevigil.storage import store


def roc_points(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every point of the all-time ROC and precision-recall curves, flagging scores at or above each cutoff."""
    curve = build_score_curve(
        scored_loans(spark, source, settings, LABEL, COPIES), [], WEIGHTED_BY_COPIES
    )
    return curve.selectExpr(
        "score AS cutoff",
        "fraud_rows_through AS true_positives",
        "clean_rows_through AS false_positives",
        "try_divide(fraud_rows_through, fraud_rows_total) AS true_positive_rate",
        "try_divide(clean_rows_through, clean_rows_total) AS false_positive_rate",
        "fraud_rows_through / (fraud_rows_through + clean_rows_through) AS precision",
    )


def threshold_sweep(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    permilles: Sequence[int] = range(5, 501, 5),
) -> DataFrame:
    """Compute metrics per product at each threshold in ``permilles``, given in thousandths.

    Loans are pre-aggregated into bins between adjacent thresholds, so only bin totals are replicated per threshold.
    """
    thresholds = sorted(set(permilles))
    bin_expr = count_edges_below(
        "score_5", [threshold / 1000 for threshold in thresholds]
    )
    loans = scored_loans(spark, source, settings, LABEL, COPIES).selectExpr(
        "*", f"{bin_expr} AS exceeded"
    )
    keys = ["product_type", "threshold_permille"]
    totals = (
        aggregate_totals(loans, ["product_type", "exceeded"], WEIGHTED_BY_COPIES)
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, thresholds))})) AS (step, threshold_permille)",
        )
        .groupBy(*keys)
        .agg(
            *named_columns(
                fraud_rows="sum(fraud_rows)",
                clean_rows="sum(clean_rows)",
                true_positives="sum(IF(exceeded > step, fraud_rows, 0))",
                false_positives="sum(IF(exceeded > step, clean_rows, 0))",
                missed_amount="sum(IF(exceeded > step, NULL, fraud_amount))",
            )
        )
    )
    metrics = [
        "flagged_rows",
        "precision",
        "recall",
        "f1score",
        "false_positive_rate",
        "fraudmissed_dollar",
    ]
    return compute_metrics_from_totals(totals, keys, metrics)


def best_threshold_by_segment(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    segments: Sequence[str] = (PARTNER, "product_type"),
) -> DataFrame:
    """Return the highest cutoff that maximizes F1 for each segment with fraud, and the current threshold's F1."""
    curve = build_score_curve(
        scored_loans(spark, source, settings, LABEL, COPIES, PARTNER),
        segments,
        WEIGHTED_BY_COPIES,
    )
    candidate_expr = """struct(
        2 * fraud_rows_through / (fraud_rows_total + fraud_rows_through + clean_rows_through) AS f1score,
        score AS cutoff,
        fraud_rows_through AS caught,
        fraud_rows_through + clean_rows_through AS flagged_rows
    )"""
    current_total_exprs = {
        column: f"sum({column})"
        for column in ("fraud_rows", "true_positives", "false_positives")
    }
    best_by_segment = curve.groupBy(*segments).agg(
        *named_columns(best=f"max({candidate_expr})", **current_total_exprs)
    )
    return best_by_segment.filter("fraud_rows > 0").selectExpr(
        *segments,
        "best.cutoff",
        "best.flagged_rows",
        "best.caught / best.flagged_rows AS precision",
        "best.caught / fraud_rows AS recall",
        "best.f1score",
        f"{METRIC_EXPRS['f1score']} AS f1score_in_use",
    )


def best_threshold_by_savings(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    cost_per_flag: int = 150,
) -> DataFrame:
    """Return the cutoff that maximizes net savings for each product, and the current threshold's net savings.

    Flagging a loan costs ``cost_per_flag`` dollars in reviews and lost business, and saves the loan amount if
    it is fraud. Each loan counts once. Ties are broken by the highest cutoff. The cutoff is null if none
    yields positive savings.
    """
    savings_expr = (
        f"IF({LABEL} = 1, coalesce(loan_amount, 0), 0) - {int(cost_per_flag)}"
    )
    curve = running_totals_by_score(
        scored_loans(spark, source, settings, LABEL),
        ["product_type"],
        "score_5",
        counts={"saving": savings_expr, "loans": "1"},
        sums={"saving_in_use": f"IF(prediction = 1, {savings_expr}, 0)"},
        descending=True,
    )
    best_cutoff_expr = "max(struct(saving_through, score_5, loans_through)) FILTER (WHERE saving_through > 0)"
    best_by_product = curve.groupBy("product_type").agg(
        *named_columns(
            best=best_cutoff_expr, net_savings_in_use=dollar_total("saving_in_use")
        )
    )
    return best_by_product.selectExpr(
        "product_type",
        "best.score_5 AS cutoff",
        "coalesce(best.loans_through, 0) AS flagged_loans",
        "CAST(coalesce(best.saving_through, 0) AS DECIMAL(28, 2)) AS net_savings",
        "net_savings_in_use",
    )


def threshold_backtest(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    lag_months: int = 2,
) -> DataFrame:
    """Backtest monthly cutoffs tuned on point-in-time labels against the current threshold.

    Each month's tuning window ends ``lag_months`` before it, as newer labels are incomplete. Within that window, only
    reasons recorded before the month count as fraud. The ``cutoff`` is the highest score that maximizes F1 on the
    window, and flags scores at or above it. The month itself is evaluated against current labels. Months with no known
    fraud in their window are omitted. Rows are weighted by ``COPIES`` throughout.
    """
    if lag_months < 0:
        raise ValueError("lag_months must not be negative")
    loans = with_time_bucket(
        scored_loans(spark, source, settings, LABEL, LABEL_TIME, COPIES),
        "created_month",
        "month",
    )
    label_month_expr = f"{bucket_start(LABEL_TIME, 'month')} AS label_month"
    loans = store(
        loans.selectExpr(
            "created_month", label_month_expr, *WEIGHTED_BY_COPIES.columns
        ),
        "backtest-loans",
    )
    loans_with_cutoffs = loans.join(
        store(_tune_monthly_cutoffs(loans, lag_months), "backtest-cutoffs"),
        "created_month",
    )

    keys = ["created_month", "history_rows", "cutoff"]
    metrics = ["precision", "recall", "f1score", "fraudmissed_dollar"]
    retuned_predictions = loans_with_cutoffs.selectExpr(
        "*", "INT(score_5 >= cutoff) AS retuned"
    )
    retuned_metrics = evaluate(
        retuned_predictions,
        keys,
        ["row_count", *metrics],
        replace(WEIGHTED_BY_COPIES, prediction="retuned"),
    )
    current_metric_columns = [f"{metric}_in_use" for metric in metrics]
    current_metrics = evaluate(
        loans, ["created_month"], metrics, WEIGHTED_BY_COPIES
    ).toDF("created_month", *current_metric_columns)
    comparison = retuned_metrics.join(current_metrics, "created_month")
    return comparison.select(
        "created_month",
        "history_rows",
        "row_count",
        "cutoff",
        *metrics,
        *current_metric_columns,
    )


def _tune_monthly_cutoffs(loans: DataFrame, lag_months: int) -> DataFrame:
    """Compute each month's ``cutoff`` and ``history_rows``, replicating only per-score totals across tuning windows."""
    months = [
        literal(row.created_month)
        for row in loans.select("created_month").distinct().collect()
    ]
    later_months_expr = f"filter(CAST(array({', '.join(months)}) AS ARRAY<DATE>), m -> m > add_months(created_month, {lag_months}))"
    score_totals = loans.groupBy("created_month", "label_month", "score_5").agg(
        *named_columns(weight=f"sum({COPIES})")
    )
    tuning_windows = score_totals.selectExpr(
        "label_month",
        "score_5",
        "weight",
        f"explode({later_months_expr}) AS created_month",
    )
    count_exprs = {
        "fraud": "IF(label_month < created_month, weight, 0)",
        "flagged": "weight",
    }
    # Only scores with known fraud are candidates: lowering the cutoff to any other score never improves F1.
    curve = running_totals_by_score(
        tuning_windows,
        ["created_month"],
        "score_5",
        count_exprs,
        descending=True,
        only="fraud > 0",
    )
    half_f1_expr = exact_ratio("fraud_through", "fraud_total + flagged_through")
    aggregations = named_columns(
        cutoff=f"max(struct({half_f1_expr}, score_5)).score_5",
        history_rows="max(flagged_total)",
    )
    return curve.dropna(subset="score_5").groupBy("created_month").agg(*aggregations)


def recall_at_false_positive_budget(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    budget_percents: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Compute recall at the lowest cutoff within each budget, for each month that has both classes.

    A budget is the maximum false positive rate, in percent. If no score meets it, the cutoff is null.
    """
    loans = with_time_bucket(
        scored_loans(spark, source, settings, LABEL, COPIES), "created_month", "month"
    )
    within_budget = "100 * clean_rows_through <= budget_percent * clean_rows_total"
    return (
        build_score_curve(loans, ["created_month"], WEIGHTED_BY_COPIES)
        .filter("fraud_rows_total > 0 AND clean_rows_total > 0")
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, budget_percents))})) AS budget_percent",
        )
        .groupBy("created_month", "budget_percent")
        .agg(
            *named_columns(
                cutoff=f"min(IF({within_budget}, score, NULL))",
                recall=f"max(IF({within_budget}, fraud_rows_through / fraud_rows_total, 0))",
                false_positive_rate=f"max(IF({within_budget}, clean_rows_through / clean_rows_total, 0))",
            )
        )
    )


def score_decile_gains(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the gains and lift table over exact deciles. Decile 1 is the riskiest, and tied scores share a decile."""
    curve = build_score_curve(
        scored_loans(spark, source, settings, LABEL, COPIES), [], WEIGHTED_BY_COPIES
    )
    rows_above_expr = (
        "fraud_rows_through + clean_rows_through - fraud_rows - clean_rows"
    )
    deciles = (
        curve.selectExpr(
            "*",
            f"INT(1 + 10 * ({rows_above_expr}) DIV (fraud_rows_total + clean_rows_total)) AS decile",
        )
        .groupBy("decile")
        .agg(
            *named_columns(
                row_count="sum(fraud_rows + clean_rows)",
                fraud_rows="sum(fraud_rows)",
                min_score="min(score)",
                max_score="max(score)",
                overall_rate="max(fraud_rows_total / (fraud_rows_total + clean_rows_total))",
                cumulative_recall="max(try_divide(fraud_rows_through, fraud_rows_total))",
            )
        )
    )
    return deciles.selectExpr(
        "* EXCEPT (overall_rate, cumulative_recall)",
        "try_divide(fraud_rows / row_count, overall_rate) AS lift",
        "cumulative_recall",
    )


def review_queue_capture(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    capacity_percent: int = 5,
) -> DataFrame:
    """Compute the fraud captured per day if analysts review only the riskiest ``capacity_percent`` of that day's loans.

    The capacity is rounded up to whole loans, and score ties are broken by loan id.
    """
    queue = scored_loans(spark, source, settings, LABEL).selectExpr(
        "DATE(created_date) AS created_day",
        "0 - score_5 AS calmness",
        "loan_id",
        LABEL,
        "loan_amount",
    )
    sort_columns = ["calmness", "loan_id"]
    sum_exprs = {"frauds": LABEL, "fraud_amount": f"IF({LABEL} = 1, loan_amount, NULL)"}
    partitioned_queue = range_partition_rows(queue, "created_day", *sort_columns)
    ranked_queue = running_totals(
        partitioned_queue,
        ["created_day"],
        sort_columns,
        "slice",
        {"loans": "1"},
        sum_exprs,
    )
    within_capacity = (
        f"loans_through <= (loans_total * {capacity_percent} + 99) DIV 100"
    )
    return ranked_queue.groupBy("created_day").agg(
        *named_columns(
            loan_count="count(*)",
            reviewed_loans=f"count_if({within_capacity})",
            fraud_loans="sum(frauds)",
            caught_loans=f"sum(IF({within_capacity}, frauds, 0))",
            caught_amount=dollar_total(f"IF({within_capacity}, fraud_amount, NULL)"),
            missed_amount=dollar_total(f"IF({within_capacity}, NULL, fraud_amount)"),
        )
    )
