"""Point-in-time history of each loan's monitoring state, as validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, Settings
from scorevigil.functions.scores import predict_label
from scorevigil.functions.sql import named_columns
from scorevigil.functions.times import (
    is_near_dst_fall_back,
    to_local_time,
    start_of_day,
)
from scorevigil.operators.decisions import (
    APPLICATION_ID,
    DECISION_COLUMNS,
    filter_since_model_start,
)
from scorevigil.operators.documents import parse_model_scores
from scorevigil.operators.joins import skew_safe_join
from scorevigil.operators.timelines import with_earlier_maxima, with_next_time
from scorevigil.plans.scoring import (
    EXTRA_SOURCE_COLUMNS,
    LABEL,
    LABEL_TIME,
    aggregate_customer_attributes,
)
from scorevigil.sources.tables import Source, open_tables

# An application's two candidates for a loan's latest decision; see ``operators.decisions.get_latest_decision_candidates``.
_CANDIDATE_COLUMNS = ("newest", "overtaken")


def loan_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per loan and maximal interval in which its score, prediction and fraud label were unchanged.

    A loan's state at a point in time is its scored loans row, built from the data available then: loans by creation time,
    decisions by load time and fraud reasons by recorded time, all compared as stored. Rows with null timestamps are
    ignored. Intervals run from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if still open).
    A late-arriving older decision does not start an interval, and a newer decision without a score leaves a gap.
    """
    source_dfs = open_tables(spark, source).read_all(
        {
            "loans": ["id", APPLICATION_ID, "customer_id", "created_date"],
            "customer_applications": ["id"],
            "customers": ["id"],
            "fraud_decisions": [*DECISION_COLUMNS, "loaded_at"],
        },
        EXTRA_SOURCE_COLUMNS[LABEL_TIME],
    )
    loans_df = (
        source_dfs["loans"]
        .filter(f"created_date > {start_of_day(settings.model_start)}")
        .withColumnRenamed("id", "loan_id")
    )
    loans_df = skew_safe_join(
        loans_df, aggregate_customer_attributes(source_dfs, LABEL_TIME), "customer_id"
    )
    candidate_changes_df = _get_candidate_changes(
        source_dfs["fraud_decisions"], settings
    )
    candidate_changes_df = candidate_changes_df.join(
        source_dfs["customer_applications"].toDF(APPLICATION_ID), APPLICATION_ID
    )

    # Clamp changes that predate the loan to its creation time, keeping only the latest.
    score_changes_df = (
        skew_safe_join(
            loans_df,
            candidate_changes_df,
            APPLICATION_ID,
            where=f"NOT {_loan_score_expr('')} <=> {_loan_score_expr('earlier_')}",
        )
        .groupBy(
            "loan_id",
            LABEL_TIME,
            *named_columns(since="greatest(loaded_at, created_date)"),
        )
        .agg(*named_columns(score_5=f"max_by({_loan_score_expr('')}, loaded_at)"))
    )
    scored_df = with_next_time(score_changes_df, "loan_id", "since", "until").filter(
        "score_5 IS NOT NULL"
    )
    clean_interval = f"since, least(until, {LABEL_TIME}), 0"
    fraud_interval = f"IF({LABEL_TIME} < since, since, {LABEL_TIME}), until, 1"
    intervals_df = scored_df.selectExpr(
        "*",
        f"stack(2, {clean_interval}, {fraud_interval}) AS (valid_from, valid_to, {LABEL})",
    )
    return intervals_df.filter(
        "valid_from IS NOT NULL AND (valid_from < valid_to OR valid_to IS NULL)"
    ).selectExpr(
        "loan_id",
        "valid_from",
        "valid_to",
        "score_5",
        f"{predict_label('score_5', settings.threshold)} AS prediction",
        LABEL,
    )


def _get_candidate_changes(decisions_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the loads that change an application's candidate decisions, with new and previous (``earlier_``) values."""
    loaded_df = parse_model_scores(
        filter_since_model_start(decisions_df, settings).filter(
            "loaded_at IS NOT NULL"
        ),
        settings,
    )
    local_time = to_local_time("created_at", settings.loan_zone)
    decision_struct = f"struct(created_at, id, {local_time} AS local_at, nanvl(score_5, NULL) AS score)"
    dst_candidate = f"max({decision_struct}) FILTER (WHERE {is_near_dst_fall_back('created_at', settings.loan_zone)})"
    per_load_df = loaded_df.groupBy(APPLICATION_ID, "loaded_at").agg(
        *named_columns(newest=f"max({decision_struct})", overtaken=dst_candidate)
    )
    candidates_df = with_earlier_maxima(
        per_load_df, APPLICATION_ID, "loaded_at", _CANDIDATE_COLUMNS
    ).selectExpr(
        f"* EXCEPT ({', '.join(_CANDIDATE_COLUMNS)})",
        *(f"greatest({name}, earlier_{name}) AS {name}" for name in _CANDIDATE_COLUMNS),
    )
    return candidates_df.filter(
        " OR ".join(
            f"NOT {name}.id <=> earlier_{name}.id" for name in _CANDIDATE_COLUMNS
        )
    )


def _loan_score_expr(prefix: str) -> str:
    """Build a SQL expression for the score of the first candidate decision made at or after loan creation."""
    when_clauses = (
        f"WHEN {prefix}{name}.local_at >= created_date THEN {prefix}{name}.score"
        for name in _CANDIDATE_COLUMNS
    )
    return f"(CASE {' '.join(when_clauses)} END)"
