"""Match loans to decisions made at or after the loan time, avoiding a many-to-many join.

A decision qualifies for a loan if it belongs to the loan's application and its UTC timestamp, converted
to the loan's local time, is not before the loan.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame

from scorevigil.config import Settings
from scorevigil.functions.sql import named_columns
from scorevigil.functions.times import (
    is_near_dst_fall_back,
    epoch_seconds,
    to_local_time,
    start_of_day,
)
from scorevigil.operators.joins import skew_safe_join
from scorevigil.operators.running import running_totals
from scorevigil.storage import snapshot

APPLICATION_ID = "customer_application_id"
DECISION_COLUMNS = ("id", APPLICATION_ID, "created_at", "model_scores")


def filter_since_model_start(
    decisions_df: DataFrame, settings: Settings, since: date | None = None
) -> DataFrame:
    """Drop, at scan time, decisions that cannot qualify in any time zone for a monitored loan from ``since`` on."""
    earliest = start_of_day(
        max(settings.model_start, since or date.min) - timedelta(days=1)
    )
    return decisions_df.filter(
        f"{APPLICATION_ID} IS NOT NULL AND created_at > {earliest}"
    )


def get_latest_decision_candidates(
    decisions_df: DataFrame,
    time_zone: str,
    payload_col: str = "model_scores",
    extra_aggs: Mapping[str, str] | None = None,
    other_key: str | None = None,
) -> DataFrame:
    """Return the one or two decisions per application that can be a loan's latest qualifying decision.

    The application's latest decision, ordered by time and then id, applies to every loan up to its
    ``decided_at_local``. Around a DST fall-back, an older decision can have a later local time;
    it then applies to loans after ``governs_after``. Both are ``max`` aggregates, so partial aggregation
    reduces an application with any number of decisions to one row per task before the shuffle.

    Args:
        payload_col: the column to return with each decision.
        extra_aggs: additional aggregates over all of an application's decisions, keyed by output name.
        other_key: the key of another record type unioned with the decisions; null in decision rows. Each distinct
            value is returned once, in a row without a decision, so one pass aggregates both record types.
    """
    extra_aggs = extra_aggs or {}
    keys = [APPLICATION_ID]
    is_valid = f"{APPLICATION_ID} IS NOT NULL AND created_at IS NOT NULL"
    if other_key:
        keys = [APPLICATION_ID, other_key]
        is_valid = f"({is_valid}) OR {other_key} IS NOT NULL"
    decision_expr = f"struct(created_at, id, {payload_col})"
    latest_df = (
        decisions_df.filter(is_valid)
        .groupBy(*keys)
        .agg(
            *named_columns(
                newest=f"max({decision_expr})",
                overtaken=f"max({decision_expr}) FILTER (WHERE {is_near_dst_fall_back('created_at', time_zone)})",
                **extra_aggs,
            )
        )
        .selectExpr(
            "*",
            f"{to_local_time('newest.created_at', time_zone)} AS newest_local",
            f"{to_local_time('overtaken.created_at', time_zone)} AS overtaken_local",
        )
    )
    candidates_expr = """
        IF(overtaken_local > newest_local,
           array(struct(newest AS decision, newest_local AS until, NULL AS after),
                 struct(overtaken AS decision, overtaken_local AS until, newest_local AS after)),
           array(struct(newest AS decision, newest_local AS until, NULL AS after)))"""
    return latest_df.selectExpr(
        *keys, *extra_aggs, f"inline({candidates_expr})"
    ).selectExpr(
        *keys,
        "decision.id AS decision_id",
        "decision.created_at AS decided_at",
        "until AS decided_at_local",
        "after AS governs_after",
        f"decision.{payload_col}",
        *extra_aggs,
    )


def decision_join_condition(loan_time_col: str) -> str:
    """Return the join condition that matches a loan to at most one row of ``get_latest_decision_candidates``."""
    return f"{loan_time_col} <= decided_at_local AND coalesce({loan_time_col} > governs_after, TRUE)"


def count_qualifying_decisions(
    loans_df: DataFrame, decisions_df: DataFrame, loan_time_col: str, time_zone: str
) -> DataFrame:
    """Count distinct qualifying decisions per application and loan time as ``decision_count``.

    Loans and decisions are unioned into one timeline per application, with a running count of decisions in
    descending time order. Decision times after an application's last loan are first clamped to that loan's time,
    so a typical single-loan application needs only one row. The result may include times without a loan.
    """
    distinct_df = decisions_df.select("id", APPLICATION_ID, "created_at").distinct()
    events_df = _align_decisions_to_loan_time(
        loans_df, distinct_df, loan_time_col, time_zone
    ).selectExpr(APPLICATION_ID, loan_time_col, "1 AS decisions")
    loan_times_df = loans_df.filter(f"{APPLICATION_ID} IS NOT NULL").selectExpr(
        APPLICATION_ID, loan_time_col, "0 AS decisions"
    )
    minute_expr = f"{epoch_seconds(loan_time_col)} DIV 60"
    timeline_df = running_totals(
        events_df.unionByName(loan_times_df),
        [APPLICATION_ID],
        [loan_time_col],
        minute_expr,
        {"decisions": "decisions"},
        descending=True,
    )
    return timeline_df.selectExpr(
        APPLICATION_ID, loan_time_col, "decisions_through AS decision_count"
    )


def get_first_and_latest_decisions(
    loans_df: DataFrame,
    decisions_df: DataFrame,
    loan_time_col: str,
    time_zone: str,
    payload_col: str,
) -> DataFrame:
    """Return the ``first`` and ``newest`` qualifying decision per application and loan time; null if none qualifies.

    Both are structs of ``created_at``, ``id`` and ``payload_col``, compared in that order. They are computed as a
    running minimum and maximum in descending time order. The timeline is range-partitioned evenly and only each
    partition's minimum and maximum are propagated, so loans and decisions can be arbitrarily skewed by application.
    """
    decision_expr = f"struct(created_at, id, {payload_col}) AS decision"
    events_df = _align_decisions_to_loan_time(
        loans_df, decisions_df, loan_time_col, time_zone
    ).selectExpr(APPLICATION_ID, loan_time_col, decision_expr)
    loan_times_df = loans_df.filter(f"{APPLICATION_ID} IS NOT NULL").selectExpr(
        APPLICATION_ID, loan_time_col, "TRUE AS has_loan"
    )
    per_time_df = (
        events_df.unionByName(loan_times_df, allowMissingColumns=True)
        .groupBy(APPLICATION_ID, loan_time_col)
        .agg(
            *named_columns(
                first="min(decision)",
                newest="max(decision)",
                has_loan="bool_or(has_loan)",
            )
        )
    )
    timeline_df = snapshot(
        per_time_df.repartitionByRange(APPLICATION_ID, loan_time_col).selectExpr(
            "*", "spark_partition_id() AS slice"
        )
    )

    later_window = f"OVER (PARTITION BY {APPLICATION_ID} ORDER BY slice DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    later_bounds_df = (
        timeline_df.groupBy(APPLICATION_ID, "slice")
        .agg(*named_columns(first="min(first)", newest="max(newest)"))
        .selectExpr(
            APPLICATION_ID,
            "slice",
            f"min(first) {later_window} AS later_first",
            f"max(newest) {later_window} AS later_newest",
        )
    )
    partition_window = (
        f"OVER (PARTITION BY {APPLICATION_ID}, slice ORDER BY {loan_time_col} DESC)"
    )
    running_df = timeline_df.join(
        later_bounds_df, [APPLICATION_ID, "slice"]
    ).selectExpr(
        APPLICATION_ID,
        loan_time_col,
        "has_loan",
        f"least(min(first) {partition_window}, later_first) AS first",
        f"greatest(max(newest) {partition_window}, later_newest) AS newest",
    )
    return running_df.filter("has_loan").drop("has_loan")


def _align_decisions_to_loan_time(
    loans_df: DataFrame, decisions_df: DataFrame, loan_time_col: str, time_zone: str
) -> DataFrame:
    """Return qualifying decisions with their local time in ``loan_time_col``, capped at the last loan's time."""
    loan_ranges_df = loans_df.groupBy(APPLICATION_ID).agg(
        *named_columns(
            first_loan=f"min({loan_time_col})", last_loan=f"max({loan_time_col})"
        )
    )
    localised_df = decisions_df.selectExpr(
        "*", f"{to_local_time('created_at', time_zone)} AS decided"
    )
    matched_df = skew_safe_join(
        localised_df, loan_ranges_df, APPLICATION_ID, where="decided >= first_loan"
    )
    return matched_df.selectExpr(
        *decisions_df.columns, f"least(decided, last_loan) AS {loan_time_col}"
    )
