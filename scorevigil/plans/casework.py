"""Reports for fraud investigators: fraud reasons, missed fraud and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, Settings
from scorevigil.functions.sql import dollar_total, exact_product, named_columns
from scorevigil.operators.joins import skew_safe_join
from scorevigil.operators.periods import with_time_bucket
from scorevigil.operators.sampling import top_n_per_group, stratified_sample
from scorevigil.plans.scoring import LABEL, PARTNER, scored_loans
from scorevigil.sources.tables import Source, Tables, open_tables


def loan_fraud_reasons(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every scored fraud loan with the sorted, distinct names of its customer's fraud reasons."""
    tables = open_tables(spark, source)
    # The size of each customer's collect_set is bounded by the number of reason types.
    customer_reasons_df = (
        _load_named_reasons(tables)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                names="sort_array(collect_set(reason_name))",
                first_reason_at="min(created_at)",
            )
        )
    )
    return skew_safe_join(
        scored_loans(spark, tables, settings), customer_reasons_df, "customer_id"
    ).selectExpr(
        "loan_id",
        "score_5",
        "prediction",
        "IF(size(names) > 0, array_join(names, ','), NULL) AS fraud_reason",
        "size(names) AS name_count",
        "first_reason_at",
    )


def recall_by_fraud_reason(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute recall per month and fraud reason. A loan counts once under each of its customer's reasons."""
    tables = open_tables(spark, source)
    customer_reasons_df = (
        _load_named_reasons(tables).select("customer_id", "reason_name").distinct()
    )
    loans_df = with_time_bucket(
        scored_loans(spark, tables, settings), "created_month", "month"
    )
    return (
        skew_safe_join(loans_df, customer_reasons_df, "customer_id")
        .groupBy("created_month", "reason_name")
        .agg(
            *named_columns(
                fraud_loans="count(*)",
                caught_loans="sum(prediction)",
                recall="avg(prediction)",
                missed_amount=dollar_total("IF(prediction = 0, loan_amount, NULL)"),
            )
        )
    )


def top_missed_fraud(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, count: int = 10
) -> DataFrame:
    """Return each week's largest fraud loans that the model did not flag, breaking ties by loan id."""
    loans_df = scored_loans(spark, source, settings, LABEL)
    missed_df = loans_df.filter(
        f"{LABEL} = 1 AND prediction = 0 AND loan_amount IS NOT NULL"
    )
    top_df = top_n_per_group(
        missed_df, ["created_week"], "loan_amount DESC, loan_id", count, "amount_rank"
    )
    return top_df.select(
        "created_week",
        "amount_rank",
        "loan_id",
        "customer_id",
        "loan_amount",
        "score_5",
        "issued",
    )


def missed_fraud_waves(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each partner's worst wave: the date range with the most excess missed fraud, given its overall miss rate.

    ``excess_missed`` is the number of missed loans above the count expected at that rate, and ``outside_rate`` is the
    miss rate of the partner's other loans. Ties are broken by earliest end date, then shortest range. Partners with
    no excess are omitted. Each loan counts once, and a null partner forms its own group.

    This is a maximum subarray search over daily totals: for each end day, the best range starts at the prior minimum
    of the cumulative excess.
    """
    is_missed = f"{LABEL} = 1 AND prediction = 0"
    agg_exprs = {
        "loan_count": "count(*)",
        "missed_loans": f"count_if({is_missed})",
        "missed_amount": dollar_total(f"IF({is_missed}, loan_amount, NULL)"),
    }
    loans_df = with_time_bucket(
        scored_loans(spark, source, settings, LABEL, PARTNER), "day", "day"
    )
    running_window = f"OVER (PARTITION BY {PARTNER} ORDER BY day)"
    cumulative_df = (
        loans_df.groupBy(PARTNER, "day")
        .agg(*named_columns(**agg_exprs))
        .selectExpr(
            "*",
            *(f"sum({name}) {running_window} AS {name}_through" for name in agg_exprs),
            *(
                f"sum({name}) {running_window} - {name} AS {name}_before"
                for name in agg_exprs
            ),
            *(
                f"sum({name}) OVER (PARTITION BY {PARTNER}) AS {name}_total"
                for name in agg_exprs
            ),
        )
    )

    def excess_expr(suffix: str) -> str:
        """Return the cumulative excess, scaled by the partner's loan count to allow exact integer comparison."""
        observed = exact_product(f"missed_loans_{suffix}", "loan_count_total")
        return f"({observed} - {exact_product(f'loan_count_{suffix}', 'missed_loans_total')})"

    start_expr = f"struct(-{excess_expr('before')} AS depth, day, {', '.join(f'{name}_before' for name in agg_exprs)})"
    waves_df = cumulative_df.selectExpr(
        "*", f"max({start_expr}) {running_window} AS start"
    ).selectExpr("*", f"{excess_expr('through')} + start.depth AS gain")
    ranked_df = waves_df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {PARTNER} ORDER BY gain DESC, day) AS place",
    )
    loan_count, missed_loans, missed_amount = (
        f"({name}_through - start.{name}_before)" for name in agg_exprs
    )
    return ranked_df.filter("place = 1 AND gain > 0").selectExpr(
        PARTNER,
        "start.day AS first_day",
        "day AS last_day",
        f"{loan_count} AS loan_count",
        f"{missed_loans} AS missed_loans",
        "DOUBLE(gain) / loan_count_total AS excess_missed",
        f"CAST({missed_amount} AS DECIMAL(28, 2)) AS missed_amount",
        f"(missed_loans_total - {missed_loans}) / (loan_count_total - {loan_count}) AS outside_rate",
    )


def audit_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    size: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample for label audits, stratified by month, label and prediction.

    ``weight`` is the number of loans that each sampled loan represents.
    """
    strata = ["created_month", LABEL, "prediction"]
    loans_df = with_time_bucket(
        scored_loans(spark, source, settings, LABEL), "created_month", "month"
    )
    sample_df = stratified_sample(
        loans_df.select(*strata, "loan_id", "score_5"), strata, "loan_id", size, seed
    )
    return sample_df.selectExpr(
        *strata,
        "draw_number",
        "loan_id",
        "score_5",
        "stratum_rows AS stratum_loans",
        "weight",
    )


def _load_named_reasons(tables: Tables) -> DataFrame:
    """Load the fraud reasons with their ``reason_name``, which is null for a null or unknown type."""
    dfs = tables.read_all({"customer_fraud_reasons": [], "fraud_reason_types": []})
    reason_types_df = dfs["fraud_reason_types"].toDF(
        "customer_fraud_reason_type_id", "reason_name"
    )
    return dfs["customer_fraud_reasons"].join(
        reason_types_df, "customer_fraud_reason_type_id", "left"
    )
