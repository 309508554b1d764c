"""Streaming jobs that track loans as their decisions and fraud labels arrive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scorevigil.functions.sql import dollar_total, literal, named_columns
from scorevigil.functions.times import to_local_time, start_of_day
from scorevigil.operators.decisions import (
    APPLICATION_ID,
    get_latest_decision_candidates,
    decision_join_condition,
    filter_since_model_start,
)
from scorevigil.operators.joins import skew_safe_join
from scorevigil.operators.metrics import compute_metrics_from_totals
from scorevigil.operators.spreading import estimate_task_count
from scorevigil.plans.scoring import (
    COPIES,
    aggregate_customer_attributes,
    required_loan_columns,
    get_monitored_loans,
    scored_loans,
)
from scorevigil.sinks.stored_table import VersionedTable
from scorevigil.sources.tables import Source, open_tables
from scorevigil.storage import cached, snapshot
from scorevigil.streaming.base import StreamJob
from scorevigil.streaming.decisions import MERGE_ROWS_PER_TASK, with_score

_LOAN_COLUMNS = ("loan_id", "created_week", COPIES)
_STATIC_LOANS_SCHEMA = (
    f"loan_id bigint, {APPLICATION_ID} bigint, customer_id bigint, created_date timestamp_ntz, created_week date, "
    f"{COPIES} bigint"
)


@dataclass
class WeeklyConfusion(StreamJob):
    """Maintains a weekly confusion matrix from the decision and fraud reason streams.

    The other tables in ``source`` must be static. A newer decision replaces a loan's prediction, or
    retracts it if it has no score. A customer's first fraud reason labels all their loans as fraud.
    Weekly totals are updated with the delta between the old and new state of the affected loans.
    Loans and states are bucketed by key, so a batch reads only the affected buckets rather than the full history.
    """

    reads = ("fraud_decisions", "customer_fraud_reasons")

    source: Source

    @cached_property
    def states(self) -> VersionedTable:
        """Each loan's latest decision, prediction and label, plus its prediction and label before the last update."""
        schema = (
            "loan_id bigint, created_week date, copies bigint, decided_at timestamp_ntz, decision_id bigint, "
            "prediction int, fraud int, old_prediction int, old_fraud int"
        )
        return self.table("loans", schema, ["loan_id"], partition_by="loan_id")

    @cached_property
    def weeks(self) -> VersionedTable:
        """Totals per week."""
        totals_schema = "fraud_rows bigint, clean_rows bigint, true_positives bigint, false_positives bigint"
        return self.table(
            "weeks", f"created_week date, {totals_schema}", ["created_week"]
        )

    def prepare(self, decisions_df: DataFrame, reasons_df: DataFrame) -> DataFrame:
        customers_df = reasons_df.select("customer_id").dropna()
        return filter_since_model_start(decisions_df, self.settings).unionByName(
            customers_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with cached(self._arrivals(batch_df)) as incoming_df, cached(
            self._news(incoming_df)
        ) as updates_df:
            # Each affected loan has one or two update rows, so this also approximates the number of changed states.
            update_count = updates_df.count()
            stored_df = self.states.read(
                before=version, matching=updates_df.select("loan_id")
            )
            states_df = _merge_states(
                stored_df,
                updates_df,
                estimate_task_count(self.spark, update_count, MERGE_ROWS_PER_TASK),
            )
            self.states.commit(states_df, version, expected_rows=update_count)
        self.weeks.add(_compute_weekly_deltas(self.states.written_in(version)), version)

    def result(self) -> DataFrame:
        metrics = [
            "true_positives",
            "false_positives",
            "false_negatives",
            "true_negatives",
            "precision",
            "recall",
        ]
        return compute_metrics_from_totals(
            self.weeks.read().filter("fraud_rows + clean_rows > 0"),
            ["created_week"],
            metrics,
        )

    def _arrivals(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to candidate predictions and one row per customer with a fraud reason, dropping documents.

        Each use of the batch rescans all its files from both streams regardless of projection, so it is used only here.
        """
        candidates_df = get_latest_decision_candidates(
            batch_df, self.settings.loan_zone, other_key="customer_id"
        )
        return with_score(candidates_df, self.settings).drop("readable", "score")

    def _news(self, incoming_df: DataFrame) -> DataFrame:
        """Build per-loan updates: one row for the latest qualifying decision, and one if the loan is labelled fraud."""
        predictions_df = incoming_df.drop("customer_id")
        customers_df = incoming_df.select("customer_id")
        loans_by_application_df, loans_by_customer_df = (
            table.candidates(incoming_df) for table in self._loans
        )
        decided_df = skew_safe_join(
            loans_by_application_df,
            predictions_df,
            APPLICATION_ID,
            where=decision_join_condition("created_date"),
        )
        labelled_df = skew_safe_join(loans_by_customer_df, customers_df, "customer_id")
        return decided_df.selectExpr(
            *_LOAN_COLUMNS, "decided_at", "decision_id", "prediction", "0 AS fraud"
        ).unionByName(
            labelled_df.selectExpr(*_LOAN_COLUMNS, "1 AS fraud"),
            allowMissingColumns=True,
        )

    @cached_property
    def _loans(self) -> list[VersionedTable]:
        """Lookup tables of monitored loans, bucketed by application and by customer, written on the first run."""
        tables = [
            self.table(f"loans-by-{key}", _STATIC_LOANS_SCHEMA, partition_by=key)
            for key in (APPLICATION_ID, "customer_id")
        ]
        if tables[-1].next_version() == 0:
            with cached(self._monitored_loans().select(*tables[0].values)) as loans_df:
                loan_count = loans_df.count()
                for table in tables:
                    table.replace(loans_df, 0, expected_rows=loan_count)
        return tables

    def _monitored_loans(self) -> DataFrame:
        """Return the loans created since the model start that have a matching application and customer."""
        frames = open_tables(self.spark, self.source).read_all(
            {
                "loans": required_loan_columns(),
                "customer_applications": ["id"],
                "customers": ["id"],
                "confirmed_fraud_logs": ["customer_id"],
            }
        )
        loans_df = get_monitored_loans(frames["loans"], self.settings).join(
            frames["customer_applications"].toDF(APPLICATION_ID), APPLICATION_ID
        )
        return skew_safe_join(
            loans_df, aggregate_customer_attributes(frames, COPIES), "customer_id"
        )


def _merge_states(
    stored_df: DataFrame, updates_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Merge updates into the stored loan states, keeping the latest decision and any fraud label."""
    combined_df = stored_df.selectExpr("*", "TRUE AS stored").unionByName(
        updates_df, allowMissingColumns=True
    )
    # With at most three rows per loan, map-side aggregation is not worth the extra sort.
    repartitioned_df = combined_df.repartition(num_partitions, "loan_id")
    merged_df = repartitioned_df.groupBy(*_LOAN_COLUMNS).agg(
        *named_columns(
            newest="max(struct(decided_at, decision_id, prediction))",
            fraud="max(fraud)",
            old_prediction="max(IF(stored, prediction, NULL))",
            old_fraud="max(IF(stored, fraud, NULL))",
        )
    )
    return merged_df.select("*", "newest.*")


def _compute_weekly_deltas(states_df: DataFrame) -> DataFrame:
    """Return deltas that add each loan's new state and subtract its old one, skipping states with no prediction."""
    deltas_df = states_df.selectExpr(
        "created_week",
        f"stack(2, fraud, prediction, {COPIES}, old_fraud, old_prediction, -{COPIES}) AS (fraud, flag, change)",
    )
    return deltas_df.filter("flag IS NOT NULL").selectExpr(
        "created_week",
        "change * fraud AS fraud_rows",
        "change * (1 - fraud) AS clean_rows",
        "change * fraud * flag AS true_positives",
        "change * (1 - fraud) * flag AS false_positives",
    )


class UndecidedLoans(StreamJob):
    """Joins the loan and decision streams to track loans with no decision within a day of creation.

    Either side may arrive first, with any delay. A loan's one-day window spans the rest of its creation date and
    the start of the next, so only each application's first and last decision per date need to be stored.
    """

    reads = ("loans", "fraud_decisions")

    @cached_property
    def answers(self) -> VersionedTable:
        """Decision times per application and loan date: the last on that date and the first on the next."""
        return self.table(
            "answers",
            "application bigint, loan_date date, last_at timestamp_ntz, next_at timestamp_ntz",
        )

    @cached_property
    def waiting(self) -> VersionedTable:
        """Pending loans with no matching decision yet."""
        return self.table(
            "waiting",
            f"loan_id bigint, {APPLICATION_ID} bigint, created_date timestamp_ntz",
            ["loan_id"],
        )

    def prepare(self, loans_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
        monitored_df = loans_df.filter(
            f"created_date > {start_of_day(self.settings.model_start)}"
        )
        decision_times_df = filter_since_model_start(
            decisions_df, self.settings
        ).selectExpr(
            APPLICATION_ID,
            f"{to_local_time('created_at', self.settings.loan_zone)} AS decided",
        )
        return monitored_df.selectExpr(
            "id AS loan_id", APPLICATION_ID, "created_date"
        ).unionByName(decision_times_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.answers.commit(
            _explode_matching_loan_dates(batch_df.filter("decided IS NOT NULL")),
            version,
        )
        loans_df = batch_df.filter("loan_id IS NOT NULL").drop("decided")
        # New loans are mostly recent, so predicate pushdown can use file statistics to skip older decisions.
        min_loan_date = (
            loans_df.selectExpr("min(DATE(created_date))").first()[0] or date.max
        )
        decision_times_df = self.answers.read(before=version + 1).filter(
            f"loan_date >= {literal(min_loan_date)}"
        )

        join_condition = expr(
            f"{APPLICATION_ID} = application AND DATE(created_date) = loan_date"
            " AND (last_at >= created_date OR next_at <= created_date + INTERVAL 1 DAY)"
        )
        unmatched_df = loans_df.join(
            decision_times_df, join_condition, "left_anti"
        ).selectExpr("*", "FALSE AS cleared")
        resolved_df = self.waiting.read(before=version).join(
            self.answers.written_in(version), join_condition, "left_semi"
        )
        self.waiting.commit(
            unmatched_df.distinct().union(resolved_df.selectExpr("*", "TRUE")),
            version,
            delete_where="cleared",
        )

    def result(self) -> DataFrame:
        """Return the pending loans whose one-day window ended before the run date."""
        return self.waiting.read().filter(
            f"created_date < {start_of_day(self.settings.as_of - timedelta(days=1))}"
        )


def _explode_matching_loan_dates(decisions_df: DataFrame) -> DataFrame:
    """Expand each decision to the loan dates it can match (its own and the day before), then aggregate the times."""
    exploded_df = decisions_df.selectExpr(
        f"{APPLICATION_ID} AS application",
        "stack(2, DATE(decided), decided, NULL, DATE(decided) - 1, NULL, decided) AS (loan_date, last_at, next_at)",
    )
    return exploded_df.groupBy("application", "loan_date").agg(
        *named_columns(last_at="max(last_at)", next_at="min(next_at)")
    )


@dataclass
class MissedFraudAlerts(StreamJob):
    """Maintains one alert per customer who has a fraud reason and issued loans that the model did not flag.

    Consumes the fraud reason stream; the other tables in ``source`` must be static.
    """

    reads = ("customer_fraud_reasons",)

    source: Source

    @cached_property
    def alerts(self) -> VersionedTable:
        """One row per alerted customer. A late-arriving reason with an earlier timestamp updates ``first_reason_at``."""
        schema = "customer_id bigint, first_reason_at timestamp_ntz, passed_loans bigint, exposed_amount decimal(28,2)"
        return self.table("alerts", schema, ["customer_id"])

    def prepare(self, reasons_df: DataFrame) -> DataFrame:
        valid_df = reasons_df.filter("customer_id IS NOT NULL")
        return valid_df.groupBy("customer_id").agg(
            *named_columns(first_reason_at="min(created_at)")
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.alerts.commit(batch_df.join(self._exposure, "customer_id"), version)

    def result(self) -> DataFrame:
        return self.alerts.read()

    @cached_property
    def _exposure(self) -> DataFrame:
        """Count and total amount of each customer's issued, unflagged loans, computed once per run."""
        unflagged_df = scored_loans(self.spark, self.source, self.settings).filter(
            "issued = 1 AND prediction = 0"
        )
        agg_exprs = named_columns(
            passed_loans="count(*)", exposed_amount=dollar_total("loan_amount")
        )
        return snapshot(unflagged_df.groupBy("customer_id").agg(*agg_exprs))
