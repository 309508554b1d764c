"""Exact classifier metrics for any grouping of scored rows.

Every metric is derived from a few additive totals, so they share a single aggregation. The two ranking
metrics need an extra pass over each group's distinct scores, which is skipped when neither is requested.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from scorevigil.config import PER_LOAN, STANDARD_METRICS, Roles
from scorevigil.functions.scores import predict_label
from scorevigil.functions.sql import literal, named_columns, quoted
from scorevigil.operators.joins import null_safe_join
from scorevigil.operators.running import running_totals_by_score, running_totals
from scorevigil.session import get_shuffle_partitions
from scorevigil.sources.tables import require_columns
from scorevigil.storage import snapshot, store

# Each row's contribution to its group's totals.
TOTAL_EXPRS = {
    "fraud_rows": "_label * _weight",
    "clean_rows": "(1 - _label) * _weight",
    "true_positives": "_label * _flag * _weight",
    "false_positives": "(1 - _label) * _flag * _weight",
    "score_sum": "_score * _weight",
    "total_amount": "_amount * _weight",
    "fraud_amount": "IF(_label = 1, _amount * _weight, NULL)",
    "missed_amount": "IF(_label = 1 AND _flag = 0, _amount * _weight, NULL)",
}

# Each distinct score's contribution to the areas under the PR and ROC curves, in descending score order.
# Scores without fraud rows contribute to neither.
AUC_EXPRS = {
    "precision_area": "fraud_rows * try_divide(fraud_rows_through, fraud_rows_through + clean_rows_through)",
    "roc_area": "fraud_rows * (clean_rows_total - clean_rows_through + clean_rows / 2)",
}

# An empty group has null totals, so all of its metrics are null except row_count, which is 0.
METRIC_EXPRS = {
    "row_count": "coalesce(fraud_rows + clean_rows, 0)",
    "flagged_rows": "true_positives + false_positives",
    "false_negatives": "fraud_rows - true_positives",
    "true_negatives": "clean_rows - false_positives",
    "precision": "IF(true_positives = 0, 0, true_positives / (true_positives + false_positives))",
    "recall": "IF(true_positives = 0, 0, true_positives / fraud_rows)",
    "f1score": "IF(true_positives = 0, 0, 2 * true_positives / (fraud_rows + true_positives + false_positives))",
    "auc_pr": "try_divide(precision_area, fraud_rows)",
    "auc_roc": "try_divide(roc_area, DOUBLE(fraud_rows) * clean_rows)",
    "fraud_rate": "try_divide(fraud_rows, fraud_rows + clean_rows)",
    "avg_score": "try_divide(score_sum, fraud_rows + clean_rows)",
    "false_positive_rate": "try_divide(false_positives, clean_rows)",
    "fraudmissed_rate": "try_divide(fraud_rows - true_positives, fraud_rows + clean_rows)",
    "fraudmissed_dollar": "IF(fraud_rows IS NULL, NULL, DOUBLE(coalesce(missed_amount, 0)))",
    "fraudmissed_dollar_rate": "try_divide(100 * DOUBLE(coalesce(missed_amount, 0)), DOUBLE(fraud_amount))",
    "fraudrate_dollar": "try_divide(DOUBLE(coalesce(fraud_amount, 0)), DOUBLE(total_amount))",
}

RANKING_METRICS = frozenset({"auc_pr", "auc_roc"})
CLASS_COUNT_EXPRS = {name: TOTAL_EXPRS[name] for name in ("fraud_rows", "clean_rows")}
_HAS_FRAUD = "fraud_rows > 0"

Evaluator = Callable[[DataFrame], Mapping[str, Column]]
RowEvaluator = Callable[[DataFrame, Sequence[str]], Iterable[DataFrame]]


def with_prediction(df: DataFrame, score_col: str, threshold: float) -> DataFrame:
    """Drop rows with a null or NaN score and add the model's ``prediction`` column."""
    scored_df = df.filter(
        f"{quoted(score_col)} IS NOT NULL AND NOT isnan({quoted(score_col)})"
    )
    return scored_df.withColumn(
        "prediction", F.expr(predict_label(quoted(score_col), threshold))
    )


def evaluate(
    df: DataFrame,
    keys: Sequence[str] = (),
    metrics: Sequence[str] = STANDARD_METRICS,
    roles: Roles = PER_LOAN,
    sums: Mapping[str, str] | None = None,
    placed: bool = False,
) -> DataFrame:
    """Return one row per group with its keys and the requested metrics, or exactly one row if there are no keys.

    ``auc_roc`` gives tied pairs half weight and is null for a single class. ``auc_pr`` is the step-wise
    average precision and is null without fraud rows. Rows without a score are excluded, and a label or
    prediction other than 0 or 1 fails the job.

    Args:
        metrics: names from ``METRIC_EXPRS``, ``TOTAL_EXPRS`` or ``sums``, in output order.
        sums: additional expressions over ``df`` to sum per group, keyed by output name.
        placed: whether ``df`` is already partitioned by ``range_partition_scores`` with ``band_rows``, so ranking
            can reuse those partitions. This lets rows in several groups be partitioned before they are replicated.
    """
    if unknown := set(metrics) - {*METRIC_EXPRS, *TOTAL_EXPRS, *(sums or {})}:
        raise ValueError(
            f"unknown metric {', '.join(sorted(unknown))}; choose from {', '.join(METRIC_EXPRS)}"
        )
    if RANKING_METRICS.isdisjoint(metrics):
        return compute_metrics_from_totals(
            aggregate_totals(df, keys, roles, sums), keys, metrics
        )
    return _compute_ranking_metrics(
        with_role_columns(df, roles),
        keys,
        metrics,
        {**TOTAL_EXPRS, **(sums or {})},
        placed,
    )


def evaluate_totals(
    totals_df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    metrics: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute metrics like ``evaluate`` from ``TOTAL_EXPRS`` pre-aggregated by ``score_col`` and any subgroups.

    Each score occurs at most once per subgroup, so the input can be range-partitioned evenly as is.
    ``num_partitions`` defaults to the session's shuffle partition count.
    """
    num_partitions = num_partitions or get_shuffle_partitions(totals_df.sparkSession)
    partitioned_df = totals_df.withColumnRenamed(
        score_col, "_score"
    ).repartitionByRange(num_partitions, *map(quoted, keys), "_score")
    count_exprs = {name: name for name in CLASS_COUNT_EXPRS}
    other_exprs = {name: name for name in TOTAL_EXPRS if name not in CLASS_COUNT_EXPRS}
    curve_df = running_totals(
        partitioned_df,
        keys,
        ["_score"],
        "spark_partition_id()",
        count_exprs,
        other_exprs,
        descending=True,
        only=_HAS_FRAUD,
        tasks=num_partitions,
    )
    return _compute_curve_metrics(curve_df, keys, metrics, TOTAL_EXPRS)


def _compute_ranking_metrics(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    sums: Mapping[str, str],
    placed: bool,
) -> DataFrame:
    count_exprs = {name: sums[name] for name in CLASS_COUNT_EXPRS}
    other_exprs = {
        name: expr for name, expr in sums.items() if name not in CLASS_COUNT_EXPRS
    }
    curve_df = running_totals_by_score(
        df,
        keys,
        "_score",
        count_exprs,
        other_exprs,
        descending=True,
        only=_HAS_FRAUD,
        placed=placed,
    )
    return _compute_curve_metrics(curve_df, keys, metrics, sums)


def _compute_curve_metrics(
    curve_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    sums: Iterable[str],
) -> DataFrame:
    total_exprs = {name: f"IF(_score IS NULL, {name}, NULL)" for name in sums}
    area_exprs = {
        name: f"IF(_score IS NULL, NULL, {expr})" for name, expr in AUC_EXPRS.items()
    }
    return compute_metrics_from_totals(
        _sum_by(curve_df, keys, {**total_exprs, **area_exprs}), keys, metrics
    )


def aggregate_totals(
    df: DataFrame,
    keys: Sequence[str],
    roles: Roles = PER_LOAN,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sum ``TOTAL_EXPRS`` and any additional ``sums`` per group."""
    return _sum_by(with_role_columns(df, roles), keys, {**TOTAL_EXPRS, **(sums or {})})


def roll_up_totals(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up fine-grained totals into coarser or overlapping groups."""
    return _sum_by(totals_df, keys, {name: name for name in TOTAL_EXPRS})


def compute_metrics_from_totals(
    totals_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute the requested metrics from aggregated totals."""
    return totals_df.selectExpr(
        *map(quoted, keys),
        *(f"{METRIC_EXPRS.get(name, name)} AS {name}" for name in metrics),
    )


def build_score_curve(
    df: DataFrame, keys: Sequence[str] = (), roles: Roles = PER_LOAN
) -> DataFrame:
    """Return each group's exact score distribution, with one row per distinct ``score``.

    Each row has the ``TOTAL_EXPRS`` sums for its score, the cumulative class counts at or above that score
    (``fraud_rows_through``, ``clean_rows_through``) and the group's total class counts
    (``fraud_rows_total``, ``clean_rows_total``).
    """
    other_exprs = {
        name: expr
        for name, expr in TOTAL_EXPRS.items()
        if name not in CLASS_COUNT_EXPRS
    }
    curve_df = running_totals_by_score(
        with_role_columns(df, roles),
        keys,
        "_score",
        CLASS_COUNT_EXPRS,
        other_exprs,
        descending=True,
    )
    return curve_df.withColumnRenamed("_score", "score")


def evaluate_custom_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    evaluator: Evaluator,
    roles: Roles = PER_LOAN,
    running_counts: bool = True,
) -> DataFrame:
    """Return one row per group with the custom metrics defined by ``evaluator``.

    The evaluator receives the scored rows and returns aggregate columns keyed by name, so groups of any size
    stay distributed. In addition to its input columns, each row has its ``score``, its ``weight`` (the
    number of rows it represents), and that weight by class in ``fraud_rows`` and ``clean_rows``.

    With ``running_counts``, rows also get the ``_through`` and ``_total`` columns of ``build_score_curve``, so order
    statistics such as medians become plain aggregates. Disable it to skip a join if the evaluator does not need them.
    """
    scored_df = with_role_columns(df, roles)
    if running_counts:
        scored_df = snapshot(scored_df)
        curve_df = running_totals_by_score(
            scored_df, keys, "_score", CLASS_COUNT_EXPRS, descending=True
        )
        scored_df = null_safe_join(
            scored_df, curve_df.drop(*CLASS_COUNT_EXPRS), [*keys, "_score"]
        )
    row_exprs = {"score": "_score", "weight": "_weight", **CLASS_COUNT_EXPRS}
    scored_df = scored_df.withColumns(
        {name: F.expr(expr) for name, expr in row_exprs.items()}
    )
    return scored_df.groupBy(*map(quoted, keys)).agg(
        *(column.alias(name) for name, column in evaluator(scored_df).items())
    )


def evaluate_rows(
    df: DataFrame, keys: Sequence[str], evaluator: RowEvaluator
) -> DataFrame:
    """Return one row per group with custom metrics that require more than one aggregation.

    The evaluator receives the full DataFrame and the key column names. It yields any number of DataFrames, each with
    the keys, some metric columns and at most one row per group. A group missing from a result gets nulls for those
    metrics. The input is materialised once, however often the evaluator reads it.
    """
    df = store(df, "evaluated-rows")
    report_df = df.select(*map(quoted, keys)).distinct()
    for metrics_df in evaluator(df, keys):
        require_columns(metrics_df.columns, keys, "the evaluator's result")
        if duplicate_cols := set(metrics_df.columns) & set(report_df.columns) - set(
            keys
        ):
            raise ValueError(
                f"the evaluator returns {', '.join(sorted(duplicate_cols))} more than once"
            )
        report_df = null_safe_join(report_df, metrics_df, keys, "left")
    return report_df


def _sum_by(df: DataFrame, keys: Sequence[str], exprs: Mapping[str, str]) -> DataFrame:
    return df.groupBy(*map(quoted, keys)).agg(
        *named_columns(**{name: f"sum({expr})" for name, expr in exprs.items()})
    )


def with_role_columns(df: DataFrame, roles: Roles) -> DataFrame:
    """Validate the role columns, copy them to the names used by ``TOTAL_EXPRS`` and drop rows without a score."""
    required_cols = (
        roles.label,
        roles.prediction,
        roles.score,
        roles.amount,
        roles.weight,
    )
    require_columns(df.columns, filter(None, required_cols), "the scored input")
    amount_expr = quoted(roles.amount) if roles.amount else "DOUBLE(NULL)"
    if any(
        field.name == roles.amount and isinstance(field.dataType, IntegralType)
        for field in df.schema
    ):
        amount_expr = f"CAST({amount_expr} AS DECIMAL(20, 0))"
    return df.selectExpr(
        "*",
        f"{_validated_binary_expr(roles.label, 'label')} AS _label",
        f"{_validated_binary_expr(roles.prediction, 'prediction')} AS _flag",
        f"DOUBLE({quoted(roles.score)}) AS _score",
        f"{amount_expr} AS _amount",
        f"{quoted(roles.weight) if roles.weight else 1} AS _weight",
    ).filter("_score IS NOT NULL AND NOT isnan(_score)")


def _validated_binary_expr(column: str, role: str) -> str:
    error_message = literal(f"the {role} column {column} must hold only 0 and 1")
    return f"IF(DOUBLE({quoted(column)}) IN (0, 1), INT({quoted(column)}), raise_error({error_message}))"
