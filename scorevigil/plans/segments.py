"""Model performance by partner, product, state, identity tier and borrower history.

Category values are compared exactly as stored, and null is treated as a separate category.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from scorevigil.config import (
    DEFAULTS,
    LAST_30_DAYS,
    LAUNCH,
    PROCESSING,
    STANDARD_METRICS,
    WEIGHTED_BY_COPIES,
    Settings,
)
from scorevigil.functions.sql import exact_product, literal, named_columns
from scorevigil.operators.joins import null_safe_join, skew_safe_join
from scorevigil.operators.metrics import (
    TOTAL_EXPRS,
    evaluate,
    evaluate_totals,
    aggregate_totals,
    with_role_columns,
    roll_up_totals,
    compute_metrics_from_totals,
)
from scorevigil.operators.periods import transpose_period_metrics, explode_periods
from scorevigil.operators.raking import rake
from scorevigil.operators.spreading import sum_by_key_partitioned, estimate_task_count
from scorevigil.plans.reports import METRICS_WITH_COUNT
from scorevigil.plans.scoring import COPIES, IDENTITY_TIER, LABEL, PARTNER, scored_loans
from scorevigil.sources.tables import Source, open_tables
from scorevigil.storage import snapshot

# Minimum number of prior loans for each borrower history segment.
HISTORY_SEGMENT_THRESHOLDS = {"serial": 10, "repeat": 2, "second": 1, "first": 0}

# Approximate number of (segment, score) aggregates per drilldown task.
CELLS_PER_TASK = 500_000


def segment_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    segments: Sequence[str] = (PARTNER, "product_type"),
) -> DataFrame:
    """Compute weekly metrics for every segment, with no minimum segment size."""
    loans = scored_loans(spark, source, settings, LABEL, COPIES, PARTNER)
    return evaluate(
        loans, [*segments, "created_week"], METRICS_WITH_COUNT, WEIGHTED_BY_COPIES
    )


def segment_drilldown(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    attributes: Sequence[str] = (PARTNER, "product_type", "state"),
) -> DataFrame:
    """Compute all-time metrics over a cube of the attributes, including all subtotals and the grand total.

    ``grouped_by`` names a row's grouping set; the other attributes are null. Loans are pre-aggregated by all
    attributes and score, and only those aggregates are replicated for the subtotals. High-cardinality scores yield
    nearly as many aggregates as loans, so the number of tasks is based on the loan count.
    """
    grouping_sets = [
        subset
        for size in range(len(attributes) + 1)
        for subset in combinations(attributes, size)
    ]
    sets_by_name = {
        literal("+".join(subset) or "total"): subset for subset in grouping_sets
    }
    masked_columns = {
        attribute: expr(
            f"IF(grouped_by IN ({', '.join(name for name in sets_by_name if attribute in sets_by_name[name])}), {attribute}, NULL)"
        )
        for attribute in attributes
    }
    tables = open_tables(spark, source)
    loans = scored_loans(spark, tables, settings, LABEL, COPIES, PARTNER)
    num_tasks = estimate_task_count(
        spark, tables.read("loans", "id").count() * len(grouping_sets), CELLS_PER_TASK
    )
    score_totals = sum_by_key_partitioned(
        with_role_columns(loans, WEIGHTED_BY_COPIES),
        [*attributes, WEIGHTED_BY_COPIES.score],
        TOTAL_EXPRS,
        num_tasks,
    )
    exploded_totals = score_totals.selectExpr(
        "*", f"explode(array({', '.join(sets_by_name)})) AS grouped_by"
    ).withColumns(masked_columns)
    return evaluate_totals(
        exploded_totals,
        ["grouped_by", *attributes],
        WEIGHTED_BY_COPIES.score,
        METRICS_WITH_COUNT,
        num_tasks,
    )


def identity_tier_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute all-time metrics by the risk tier of the latest identity check, for loans that entered processing."""
    loans = scored_loans(spark, source, settings, LABEL, COPIES, variant=PROCESSING)
    return evaluate(
        loans.selectExpr("*", f"{IDENTITY_TIER} AS tier"),
        ["tier"],
        METRICS_WITH_COUNT,
        PROCESSING.roles,
    )


def weakest_slices(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    attributes: Sequence[str] = (PARTNER, "payment_method", "product_type", "state"),
    count: int = 20,
) -> DataFrame:
    """Rank one- and two-attribute slices by false negatives in excess of what the overall miss rate predicts."""
    fraud_loans = scored_loans(spark, source, settings, LABEL, PARTNER).filter(
        f"{LABEL} = 1"
    )
    segment_counts = snapshot(
        fraud_loans.groupBy(*attributes).agg(
            *named_columns(frauds="count(*)", misses="count_if(prediction = 0)")
        )
    )
    total_frauds, total_misses = segment_counts.selectExpr(
        "coalesce(sum(frauds), 0)", "coalesce(sum(misses), 0)"
    ).first()

    def build_slice_fields(index: int, attribute: str | None) -> str:
        name, value = (literal(attribute), attribute) if attribute else ("NULL", "NULL")
        return f"STRING({name}) AS attribute_{index}, STRING({value}) AS value_{index}"

    slice_exprs = (
        f"struct({build_slice_fields(1, first)}, {build_slice_fields(2, second)})"
        for first, second in combinations([*attributes, None], 2)
    )
    slice_key = ["attribute_1", "value_1", "attribute_2", "value_2"]
    # Scale expected minus actual misses by the total fraud count to get an integer, so that ties are exact.
    shortfall_expr = f"{exact_product('sum(frauds)', str(total_misses))} - {exact_product('sum(misses)', str(total_frauds))}"
    worst_slices = (
        segment_counts.selectExpr(
            "frauds", "misses", f"inline(array({', '.join(slice_exprs)}))"
        )
        .groupBy(*slice_key)
        .agg(
            *named_columns(
                fraud_loans="sum(frauds)",
                missed_loans="sum(misses)",
                shortfall=shortfall_expr,
            )
        )
        .orderBy("shortfall", *slice_key)
        .limit(count)
    )
    columns = [*slice_key, "fraud_loans", "missed_loans"]
    ranking = worst_slices.selectExpr(
        f"sort_array(collect_list(struct(shortfall, {', '.join(columns)}))) AS slices"
    )
    return ranking.selectExpr("posexplode(slices) AS (position, slice)").selectExpr(
        "position + 1 AS slice_rank",
        *(f"slice.{column}" for column in columns),
        f"try_divide(DOUBLE(-slice.shortfall), {total_frauds}) AS excess_missed",
    )


def repeat_borrower_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute metrics by the customer's number of prior loans, scored or not.

    All of a customer's loans share one label. The top segment starts at ten prior loans, so each loan is compared
    with only the customer's ten earliest.
    """
    tables = open_tables(spark, source)
    earliest_loan_dates = (
        tables.read("loans", "customer_id", "created_date")
        .dropna()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY customer_id ORDER BY created_date) AS position",
        )
        .filter(f"position <= {max(HISTORY_SEGMENT_THRESHOLDS.values())}")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                **{
                    f"nth_{n}": f"max(IF(position = {n}, created_date, NULL))"
                    for n in HISTORY_SEGMENT_THRESHOLDS.values()
                    if n
                }
            )
        )
    )
    when_clauses = (
        f"WHEN {f'nth_{n} < created_date' if n else 'TRUE'} THEN {literal(name)}"
        for name, n in HISTORY_SEGMENT_THRESHOLDS.items()
    )
    loans = skew_safe_join(
        scored_loans(spark, tables, settings, LABEL, COPIES),
        earliest_loan_dates,
        "customer_id",
    )
    loans = snapshot(
        loans.selectExpr(
            f"CASE {' '.join(when_clauses)} END AS history",
            "customer_id",
            *WEIGHTED_BY_COPIES.columns,
        )
    )
    customer_counts = loans.groupBy("history").agg(
        *named_columns(customer_count="count(DISTINCT customer_id)")
    )
    report = evaluate(loans, ["history"], METRICS_WITH_COUNT, WEIGHTED_BY_COPIES).join(
        customer_counts, "history"
    )
    return report.selectExpr(
        "history", "row_count", "customer_count", *STANDARD_METRICS
    )


def mix_adjusted_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    attributes: Sequence[str] = ("product_type", "payment_method", "state"),
    sweeps: int = 20,
) -> DataFrame:
    """Compute metrics for the launch period, the last 30 days, and those days reweighted to the launch segment mix.

    Any change that remains in ``adjusted_value`` is attributed to the model rather than to population shift.
    """
    periods = {
        "baseline_value": LAUNCH.dates(settings),
        "current_value": LAST_30_DAYS.dates(settings),
    }
    loans = explode_periods(scored_loans(spark, source, settings, LABEL), periods)
    totals = snapshot(aggregate_totals(loans, ["period", *attributes]))
    row_count_exprs = {
        name: f"sum(IF(period = {literal(period)}, fraud_rows + clean_rows, 0))"
        for name, period in (
            ("target_rows", "baseline_value"),
            ("sample_rows", "current_value"),
        )
    }
    weights = rake(
        totals.groupBy(*attributes).agg(*named_columns(**row_count_exprs)),
        attributes,
        sweeps,
    ).filter("weight > 0")
    adjusted_totals = null_safe_join(
        totals.filter("period = 'current_value'"), weights, attributes
    ).selectExpr(
        "'adjusted_value' AS period",
        *(f"{column} * weight AS {column}" for column in TOTAL_EXPRS),
    )
    metrics = ["precision", "recall", "false_positive_rate", "fraud_rate", "avg_score"]
    period_totals = roll_up_totals(
        totals.drop(*attributes).unionByName(adjusted_totals), ["period"]
    )
    return transpose_period_metrics(
        compute_metrics_from_totals(period_totals, ["period"], metrics),
        [*periods, "adjusted_value"],
        metrics,
        spelling={},
    )
