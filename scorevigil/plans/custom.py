"""Extension points for custom SQL populations and user-defined metrics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from scorevigil.config import DEFAULTS, WEIGHTED_BY_COPIES, Settings
from scorevigil.functions.sql import named_columns
from scorevigil.functions.times import DATE_UNITS, validate_unit
from scorevigil.operators.metrics import (
    Evaluator,
    RowEvaluator,
    evaluate_rows,
    evaluate_custom_aggregates,
    with_prediction,
)
from scorevigil.operators.running import exact_medians
from scorevigil.operators.summaries import PythonEvaluator, evaluate_in_python
from scorevigil.plans import associations
from scorevigil.plans.decisions import decision_scores, scored_decisions
from scorevigil.plans.scoring import COPIES, LABEL, scored_loans, scored_table
from scorevigil.sources.sql import query_tables
from scorevigil.sources.tables import Source, open_tables, require_columns

ASSOCIATION_EVALUATOR = PythonEvaluator(
    associations.summarise,
    associations.combine,
    associations.finish,
    returns="row_count bigint, matthews double, score_amount_correlation double, flagged_state_entropy double",
    reads=(LABEL, "prediction", "score_5", "loan_amount", "state"),
)


def caller_query_scoring(
    spark: SparkSession,
    source: Source,
    sql: str,
    settings: Settings = DEFAULTS,
    bucket_unit: str = "week",
    score: str = "score",
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a user-supplied query, drop rows with a missing ``score`` and add the ``prediction`` column.

    The query can reference any source table, as well as the ``scored_decisions`` and ``decision_scores``
    views of the parsed score documents. ``:start_date`` (the model start date), ``:bucket_unit`` and any
    additional ``parameters`` are bound as query parameters, never interpolated into the SQL.
    """
    validate_unit(bucket_unit, DATE_UNITS)
    tables = open_tables(spark, source)
    query_params = {
        "start_date": settings.model_start,
        "bucket_unit": bucket_unit,
        **(parameters or {}),
    }
    views = {
        "scored_decisions": lambda: scored_decisions(
            spark, tables, settings, previous_model=True
        ),
        "decision_scores": lambda: decision_scores(spark, tables),
    }
    population_df = query_tables(tables, sql, query_params, views)
    require_columns(population_df.columns, [score], "the query's result")
    return with_prediction(population_df, score, settings.threshold)


def custom_weekly_metrics(
    spark: SparkSession,
    source: Source,
    evaluator: Evaluator,
    settings: Settings = DEFAULTS,
    running_counts: bool = True,
) -> DataFrame:
    """Compute weekly metrics with a custom evaluator; see ``operators.metrics.evaluate_custom_aggregates``."""
    loans_df = scored_loans(spark, source, settings, LABEL, COPIES)
    return evaluate_custom_aggregates(
        loans_df, ["created_week"], evaluator, WEIGHTED_BY_COPIES, running_counts
    )


def class_separation(loans: DataFrame) -> dict[str, Column]:
    """Evaluator for the Kolmogorov-Smirnov distance between fraud and non-fraud scores, and each class's median."""

    def cumulative_share(count_col: str) -> Column:
        return try_divide(loans[f"{count_col}_through"], loans[f"{count_col}_total"])

    def median_score(count_col: str) -> Column:
        midpoint_offset = (
            2 * loans[f"{count_col}_through"] - loans[f"{count_col}_total"]
        )
        return (
            F.max(when(midpoint_offset >= 0, loans["score"])) / 2
            + F.max(when(midpoint_offset > 0, loans["score"])) / 2
        )

    return {
        "separation": F.max(
            F.abs(cumulative_share("fraud_rows") - cumulative_share("clean_rows"))
        ),
        "median_fraud_score": median_score("fraud_rows"),
        "median_clean_score": median_score("clean_rows"),
    }


def custom_row_metrics(
    spark: SparkSession,
    source: Source,
    evaluator: RowEvaluator,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute weekly metrics with a custom row evaluator; see ``operators.metrics.evaluate_rows``.

    The evaluator receives all columns of the scored table, with duplicates as separate rows.
    """
    return evaluate_rows(
        scored_table(spark, source, settings), ["created_week"], evaluator
    )


def exposure(loans: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Row evaluator for issued share, median amount, largest missed fraud and the top state's share of missed fraud."""
    is_false_negative = f"{LABEL} = 1 AND prediction = 0"
    yield loans.groupBy(*keys).agg(*named_columns(issued_share="avg(issued)"))
    yield exact_medians(loans, keys, "loan_amount", "median_amount")
    missed_by_state_df = (
        loans.filter(is_false_negative)
        .groupBy(*keys, "state")
        .agg(*named_columns(misses="count(*)", largest="max(loan_amount)"))
    )
    yield missed_by_state_df.groupBy(*keys).agg(
        *named_columns(
            largest_missed_amount="DOUBLE(max(largest))",
            top_state_missed_share="max(misses) / sum(misses)",
        )
    )


def python_metrics(
    spark: SparkSession,
    source: Source,
    evaluator: PythonEvaluator,
    keys: Sequence[str] = ("created_week",),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute per-group metrics with plain Python or NumPy code; see ``operators.summaries.evaluate_in_python``.

    Any column of the scored table can be an evaluator input or a grouping key. Duplicates appear as separate rows.
    """
    return evaluate_in_python(scored_table(spark, source, settings), keys, evaluator)
