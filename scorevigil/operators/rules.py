"""Learn short lists of interpretable rules that select rows with a high target rate.

Rules are learned on pre-aggregated *cells*. Each cell represents ``row_count`` equivalent rows, ``targets``
of which are in the target class, and lists all the ``rules`` they satisfy.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate, combinations, product
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_position,
    col,
    expr,
    get,
    length,
    lit,
)

from scorevigil.functions.scores import count_edges_below
from scorevigil.functions.sql import literal, named_columns


def compute_quantile_cuts(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[int]:
    """Return a column's quantiles as integers with two significant digits, or ``[0]`` if it has no values.

    Values are rounded before counting, so at most a few thousand rows are collected to the driver.
    """
    unit = f"pow(10, floor(log10(greatest(abs({column}), 10))) - 1)"
    histogram_df = (
        df.dropna(subset=column)
        .groupBy(*named_columns(cut=f"BIGINT(ceil({column} / {unit}) * {unit})"))
        .count()
    )
    cuts, counts = zip(*(sorted(histogram_df.collect()) or [(0, 1)]))
    cumulative_counts = list(accumulate(counts))
    return sorted(
        {
            cuts[bisect_left(cumulative_counts, p * cumulative_counts[-1])]
            for p in probabilities
        }
    )


def bucketize_expr(value: str, cuts: Sequence[int]) -> str:
    """Map values between adjacent cuts to one representative. They satisfy the same rules, so they can share a cell."""
    bucket_values = ", ".join(map(str, [*cuts, cuts[-1] + 1]))
    return f"IF({value} IS NULL, NULL, array({bucket_values})[{count_edges_below(value, cuts)}])"


def candidate_rules_expr(
    categorical_columns: Sequence[str],
    cuts: Mapping[str, Sequence[int]],
    max_conditions: int,
) -> str:
    """Build an expression for the array of all rules that a row satisfies, each written as a SQL predicate.

    A rule has up to ``max_conditions`` conditions on different columns. Each is either an equality on a
    categorical column or a comparison of a numeric column with one of its ``cuts``.
    """

    def equality_expr(column: str) -> str:
        return f"coalesce('{column} = ' || quote({column}), '{column} IS NULL')"

    def threshold_expr(column: str, cut: int) -> str:
        return f"CASE WHEN {column} > {cut} THEN '{column} > {cut}' WHEN {column} <= {cut} THEN '{column} <= {cut}' END"

    column_conditions = [[equality_expr(column)] for column in categorical_columns]
    column_conditions += [
        [threshold_expr(column, cut) for cut in cut_points]
        for column, cut_points in cuts.items()
    ]
    rules = (
        " || ' AND ' || ".join(conditions)
        for size in range(1, max_conditions + 1)
        for condition_lists in combinations(column_conditions, size)
        for conditions in product(*condition_lists)
    )
    return f"array_compact(array({', '.join(rules)}))"


def learn_rules(
    cells_df: DataFrame, max_rules: int, min_targets: int, alpha: float = 0.05
) -> list[str]:
    """Learn rules by sequential covering, fitting each on the rows that no earlier rule covers.

    The best rule is the one whose target rate exceeds the base rate of the remaining rows by the most standard
    errors. It must cover at least ``min_targets`` targets and pass a likelihood-ratio test. The test is
    Bonferroni-corrected for the number of candidates, limiting the family-wise error rate to about ``alpha``.
    """
    selected_rules: list[str] = []
    while len(selected_rules) < max_rules and (
        rule := _find_best_rule(cells_df, min_targets, alpha)
    ):
        selected_rules.append(rule)
        cells_df = cells_df.filter(~array_contains("rules", rule))
    return selected_rules


def assign_first_matching_rule(cells_df: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Return the cells that match any rule, each with its first matching ``rule`` and ``rule_number``."""
    ordered_rules = lit(list(rules)).cast("array<string>")
    matched_df = cells_df.withColumn(
        "rule", get(array_intersect(ordered_rules, "rules"), 0)
    ).dropna(subset="rule")
    return matched_df.withColumn(
        "rule_number", array_position(ordered_rules, col("rule")).cast("int")
    )


def _find_best_rule(cells_df: DataFrame, min_targets: int, alpha: float) -> str | None:
    base_rate = cells_df.selectExpr("try_divide(sum(targets), sum(row_count))").first()[
        0
    ]
    if base_rate is None or not 0 < base_rate < 1:
        return None
    candidates_df = (
        cells_df.selectExpr("explode(rules) AS rule", "row_count", "targets")
        .groupBy("rule")
        .agg(
            *named_columns(
                found="sum(targets)",
                size="sum(row_count)",
                expected=f"sum(row_count) * {literal(base_rate)}",
            )
        )
    )
    critical_value = (
        NormalDist().inv_cdf(1 - alpha / max(candidates_df.count(), 1)) ** 2 / 2
    )
    log_ratio = "found * ln(found / expected) + coalesce((size - found) * ln((size - found) / (size - expected)), 0)"
    best_row = (
        candidates_df.filter(
            f"found >= {min_targets} AND found > expected AND {log_ratio} >= {literal(critical_value)}"
        )
        .orderBy(
            expr("(found - expected) / sqrt(expected)").desc(), length("rule"), "rule"
        )
        .first()
    )
    return best_row and best_row.rule
