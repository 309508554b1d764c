"""DeLong's test for comparing two paired ROC AUCs (DeLong, DeLong and Clarke-Pearson, 1988)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorevigil.functions.sql import named_columns, quoted
from scorevigil.operators.joins import null_safe_join
from scorevigil.operators.running import running_totals_by_score
from scorevigil.storage import snapshot


def compare_aucs(
    df: DataFrame, keys: Sequence[str], label_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Test whether ``second_col`` has a higher AUC than ``first_col``, per group with at least two rows of each class.

    A row's placement value is the fraction of the other class it is correctly ranked against. Placements are derived
    from running counts per score, as in Sun and Xu (2014), which avoids pairwise comparisons.

    Returns:
        The keys, ``fraud_rows``, ``clean_rows``, ``first_auc``, ``second_auc``, the
        ``standard_error`` of their difference and its ``z_score``, which is null if the error is 0.
    """
    group_cols = [quoted(key) for key in keys]
    case_cols = named_columns(
        is_fraud=f"{quoted(label_col)} = 1",
        first_score=quoted(first_col),
        second_score=quoted(second_col),
    )
    cases_df = snapshot(
        df.groupBy(*group_cols, *case_cols).agg(*named_columns(size="count(*)"))
    )
    moments_df = _compute_class_moments(
        _with_placement_counts(cases_df, keys), group_cols
    )
    moments_expr = "max(struct(size, first_mean, second_mean, variance))"
    class_aggs = named_columns(
        fraud=f"{moments_expr} FILTER (WHERE is_fraud)",
        clean=f"{moments_expr} FILTER (WHERE NOT is_fraud)",
    )
    stats_df = (
        moments_df.groupBy(*group_cols)
        .agg(*class_aggs)
        .filter("fraud.size >= 2 AND clean.size >= 2")
        .selectExpr(
            *group_cols,
            "fraud.size AS fraud_rows",
            "clean.size AS clean_rows",
            "fraud.first_mean / (2 * clean.size) AS first_auc",
            "fraud.second_mean / (2 * clean.size) AS second_auc",
            "sqrt(fraud.variance / pow(2 * clean.size, 2) / fraud.size"
            " + clean.variance / pow(2 * fraud.size, 2) / clean.size) AS standard_error",
        )
    )
    return stats_df.selectExpr(
        "*", "try_divide(second_auc - first_auc, standard_error) AS z_score"
    )


def _with_placement_counts(cases_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``first_wins`` and ``second_wins``: each case's concordant pairs with the other class under each score.

    Counts are doubled (2 per concordant pair, 1 per tie) so that they and their differences are integers.
    """
    class_sizes = {"fraud": "IF(is_fraud, size, 0)", "clean": "IF(is_fraud, 0, size)"}
    placements_df = cases_df
    for prefix in ("first", "second"):
        counts_df = running_totals_by_score(
            cases_df, keys, f"{prefix}_score", class_sizes
        ).selectExpr(
            *map(quoted, keys),
            f"{prefix}_score",
            "2 * clean_through - clean AS as_fraud",
            "2 * (fraud_total - fraud_through) + fraud AS as_clean",
        )
        placements_df = null_safe_join(
            placements_df, counts_df, [*keys, f"{prefix}_score"]
        ).selectExpr(
            "* EXCEPT (as_fraud, as_clean)",
            f"DOUBLE(IF(is_fraud, as_fraud, as_clean)) AS {prefix}_wins",
        )
    return placements_df


def _compute_class_moments(
    placements_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the mean placement counts and the sample variance of their paired differences, per group and class."""
    diff = "(second_wins - first_wins)"
    sum_of_squares = (
        f"sum(size * {diff} * {diff}) - pow(sum(size * {diff}), 2) / sum(size)"
    )
    return placements_df.groupBy(*group_cols, "is_fraud").agg(
        *named_columns(
            size="sum(size)",
            first_mean="sum(size * first_wins) / sum(size)",
            second_mean="sum(size * second_wins) / sum(size)",
            variance=f"IF(min({diff}) = max({diff}), 0, greatest({sum_of_squares}, 0) / (sum(size) - 1))",
        )
    )
