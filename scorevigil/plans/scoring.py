"""The scored loans dataset on which every report is built."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import (
    DEFAULTS,
    OPERATIONAL,
    PROCESSING,
    STANDARD,
    TRIAL,
    Settings,
    Variant,
)
from scorevigil.functions.sql import literal, named_columns
from scorevigil.functions.times import bucket_start, start_of_day
from scorevigil.operators.decisions import (
    APPLICATION_ID,
    DECISION_COLUMNS,
    get_latest_decision_candidates,
    decision_join_condition,
    filter_since_model_start,
)
from scorevigil.operators.documents import parse_model_scores
from scorevigil.operators.joins import skew_safe_join, replicate_rows
from scorevigil.operators.metrics import with_prediction
from scorevigil.sources.schemas import IDENTITY_FLAGS
from scorevigil.sources.tables import Source, open_tables

# Statuses indicating that a loan was disbursed.
ISSUED_STATUSES = ("current", "late", "paid_off", "charged_off")

LABEL = "suspected_fraud"
LABEL_TIME = "first_reason_at"
HIGH_CONFIDENCE = "high_confidence_fraud_indicator"
COPIES = "copies"
PARTNER = "partner"
PREVIOUS_SCORE = "score_4"

# Source tables and columns required by each optional column of the scored loans.
EXTRA_SOURCE_COLUMNS = {
    LABEL: {"customer_fraud_reasons": ["customer_id"]},
    LABEL_TIME: {"customer_fraud_reasons": ["customer_id", "created_at"]},
    HIGH_CONFIDENCE: {
        "customers": [HIGH_CONFIDENCE],
        "confirmed_fraud_logs": ["customer_id"],
    },
    COPIES: {"confirmed_fraud_logs": ["customer_id"]},
    PARTNER: {"customer_applications": [PARTNER]},
    PREVIOUS_SCORE: {},
}
IDENTITY_COLUMNS = (APPLICATION_ID, "row_num_recent", *IDENTITY_FLAGS)

# The highest risk tier flagged by an identity check.
IDENTITY_TIER = """
    CASE WHEN risk_summary_identity_high = 1 THEN 'high'
         WHEN risk_summary_identity_medium = 1 THEN 'medium'
         WHEN risk_summary_identity_low = 1 THEN 'low'
         ELSE 'none'
    END"""

# Aggregate expressions for the optional customer-level columns, over the union of customers, reasons and logs.
_CUSTOMER_ATTRIBUTE_EXPRS = {
    LABEL: "INT(bool_or(origin = 'customer_fraud_reasons'))",
    LABEL_TIME: "min(created_at) FILTER (WHERE origin = 'customer_fraud_reasons')",
    HIGH_CONFIDENCE: f"INT(bool_or(origin = 'confirmed_fraud_logs' OR {HIGH_CONFIDENCE} IS TRUE))",
    COPIES: "greatest(count_if(origin = 'confirmed_fraud_logs'), 1)",
}


def required_loan_columns(variant: Variant = STANDARD) -> list[str]:
    """Return the ``loans`` columns required by ``get_monitored_loans``."""
    amount_column = "amount_cents" if variant.amount_in_cents else "loan_amount"
    return [
        "id",
        APPLICATION_ID,
        "customer_id",
        variant.time_column,
        "status",
        "state",
        "payment_method",
        amount_column,
    ]


def get_monitored_loans(
    loans: DataFrame, settings: Settings, variant: Variant = STANDARD
) -> DataFrame:
    """Return the loans after the model start, with their week, dollar amount and ``issued`` flag."""
    time_column = variant.time_column
    return loans.filter(
        f"{time_column} > {start_of_day(settings.model_start)}"
    ).selectExpr(
        "id AS loan_id",
        APPLICATION_ID,
        "customer_id",
        time_column,
        f"{bucket_start(time_column, 'week')} AS {variant.week_column}",
        "status",
        f"IF(status IN ({', '.join(map(literal, ISSUED_STATUSES))}), 1, 0) AS issued",
        "state",
        "payment_method",
        (
            "amount_cents DIV 100 AS loan_amount"
            if variant.amount_in_cents
            else "loan_amount"
        ),
    )


def aggregate_customer_attributes(
    frames: Mapping[str, DataFrame], *extra_columns: str
) -> DataFrame:
    """Return one row per ``customer_id`` in ``customers``, with the customer-level columns in ``extra_columns``.

    Customers, reasons and logs are unioned and grouped once, so partial aggregation reduces a customer
    with any number of reasons or logs to one row per task before the shuffle.
    """
    customers = frames["customers"].withColumnRenamed("id", "customer_id")
    attribute_exprs = {
        name: _CUSTOMER_ATTRIBUTE_EXPRS[name]
        for name in extra_columns
        if name in _CUSTOMER_ATTRIBUTE_EXPRS
    }
    if not attribute_exprs:
        return customers
    source_dfs = {"customers": customers}
    source_dfs.update(
        {
            name: frames[name]
            for name in ("customer_fraud_reasons", "confirmed_fraud_logs")
            if name in frames
        }
    )
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            df.selectExpr("*", f"{literal(name)} AS origin")
            for name, df in source_dfs.items()
        ),
    )
    customer_attributes = unioned_df.groupBy("customer_id").agg(
        *named_columns(known="bool_or(origin = 'customers')", **attribute_exprs)
    )
    return customer_attributes.filter("known").drop("known")


def get_latest_identity_checks(identity_risk: DataFrame) -> DataFrame:
    """Count each application's latest identity ``checks`` per distinct combination of risk flags."""
    latest_checks = identity_risk.filter("row_num_recent = 1")
    return latest_checks.groupBy(APPLICATION_ID, *IDENTITY_FLAGS).agg(
        *named_columns(checks="count(*)")
    )


def scored_loans(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *extra_columns: str,
    variant: Variant = STANDARD,
    since: date | None = None,
) -> DataFrame:
    """Return one row per monitored loan that has a matching application and customer and a usable score.

    The score comes from the latest decision at or after the loan. If that decision has no score, the loan is
    dropped, with no fallback to older decisions. Optional sources are read only if ``extra_columns`` needs them:

    * ``LABEL``: 1 if the customer has any fraud reason, regardless of when it was recorded.
    * ``LABEL_TIME``: the earliest non-null timestamp of the customer's fraud reasons.
    * ``HIGH_CONFIDENCE``: 1 if investigators flagged the customer or confirmed a fraud.
    * ``COPIES``: the loan's weight in the published reports, equal to its customer's number of
      confirmed-fraud logs, with a minimum of 1. For a variant with ``identity_risk``, the loan also has
      one row per distinct set of latest identity flags, weighted by the number of such checks.
    * ``PARTNER``: the partner that referred the application.
    * ``PREVIOUS_SCORE``: the previous model's score in the same decision.

    ``since`` excludes loans before that date. It also pushes a filter down to the decisions scan to skip
    decisions too old to match any remaining loan.
    """
    include_identity = variant.identity_risk and COPIES in extra_columns
    tables = open_tables(spark, source)
    frames = tables.read_all(
        {
            "loans": required_loan_columns(variant),
            "customer_applications": ["id", "product_type"],
            "customers": ["id"],
            "fraud_decisions": DECISION_COLUMNS,
        },
        {"identity_risk": IDENTITY_COLUMNS} if include_identity else {},
        *(EXTRA_SOURCE_COLUMNS[column] for column in extra_columns),
    )

    def join_scores(source_dfs: Mapping[str, DataFrame], colocated: bool) -> DataFrame:
        loans = get_monitored_loans(source_dfs["loans"], settings, variant)
        if since:
            loans = loans.filter(f"{variant.time_column} >= {start_of_day(since)}")
        recent_decisions = filter_since_model_start(
            source_dfs["fraud_decisions"], settings, since
        )
        scores = parse_model_scores(
            get_latest_decision_candidates(recent_decisions, settings.loan_zone),
            settings,
            PREVIOUS_SCORE in extra_columns,
        )
        # Force a sort-merge join: ids compress so well that, going by file size, Spark would broadcast millions of rows.
        source_applications = (
            source_dfs["customer_applications"]
            .withColumnRenamed("id", APPLICATION_ID)
            .hint("merge")
        )
        applications = with_prediction(scores, "score_5", settings.threshold).join(
            source_applications, APPLICATION_ID
        )
        if include_identity:
            applications = applications.join(
                get_latest_identity_checks(source_dfs["identity_risk"]),
                APPLICATION_ID,
                "left",
            )
        return skew_safe_join(
            loans,
            applications,
            APPLICATION_ID,
            where=decision_join_condition(variant.time_column),
            colocated=colocated,
        )

    loans = reduce(
        DataFrame.union,
        (join_scores(*split) for split in tables.by_application(frames)),
    )
    loans = skew_safe_join(
        loans, aggregate_customer_attributes(frames, *extra_columns), "customer_id"
    )
    if include_identity:
        loans = loans.selectExpr(
            f"* EXCEPT ({COPIES}, checks)",
            f"{COPIES} * coalesce(checks, 1) AS {COPIES}",
        )
    return loans.drop("readable", "governs_after")


def scored_table(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    variant: Variant = STANDARD,
) -> DataFrame:
    """Return the scored loans with labels and predictions, replicating each row by its report weight."""
    labels = [HIGH_CONFIDENCE, LABEL] if variant.shows_high_confidence else [LABEL]
    loans = scored_loans(
        spark, source, settings, *labels, COPIES, variant=variant
    ).selectExpr(
        "loan_id",
        variant.time_column,
        variant.week_column,
        "status",
        "issued",
        *labels,
        "score_5_old",
        "score_5_new",
        "score_5",
        "state",
        "payment_method",
        "loan_amount",
        "product_type",
        *(IDENTITY_FLAGS if variant.identity_risk else ()),
        "prediction",
        COPIES,
    )
    return replicate_rows(loans, COPIES, "loan_id")


def scored_table_by_processing_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the scored table using each loan's processing start time, including identity-risk flags."""
    return scored_table(spark, source, settings, PROCESSING)


def scored_table_operational(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the scored table from the operational system's creation time and amounts in cents."""
    return scored_table(spark, source, settings, OPERATIONAL)


def scored_table_trial(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the scored table using each loan's creation time, including identity-risk flags."""
    return scored_table(spark, source, settings, TRIAL)
