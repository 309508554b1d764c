"""Probability calibration: Platt scaling (Platt, 1999) and isotonic regression (Zadrozny and Elkan, 2002)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scorevigil.functions.scores import log_odds
from scorevigil.functions.sql import named_columns, quoted
from scorevigil.session import get_shuffle_partitions

_BINS_PER_LOG_ODDS = 4096
_NEWTON_STEPS = 200
_FIT_SCHEMA = "row_count bigint, fraud_rows bigint, intercept double, slope double"
_STEP_SCHEMA = "min_score double, max_score double, row_count bigint, fraud_rows bigint"
_STEP_COLUMNS = ["min_score", "max_score", "row_count", "fraud_rows"]


def fit_logistic(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Fit a logistic regression of the label on the score's log odds, returning ``intercept`` and ``slope`` per group.

    The log likelihood has an L2 penalty of half the squared distance from the identity calibration
    (0, 1), which keeps the coefficients finite for very small or single-class groups.

    The input is scanned once. Log odds lie within 13.9 of zero and are aggregated into bins of width
    1/4096, so a group of any size reduces to at most 114,000 rows. Each bin keeps its mean and variance,
    so the error in a row's likelihood is cubic in the bin width, about 1e-13.
    """
    group_cols = [quoted(key) for key in keys]
    bins_df = (
        df.selectExpr(
            *group_cols,
            f"{log_odds(quoted(score_col))} AS _x",
            f"{quoted(label_col)} AS _y",
        )
        .selectExpr("*", f"floor(_x * {_BINS_PER_LOG_ODDS}) AS _bin")
        .groupBy(*group_cols, "_bin")
        .agg(
            *named_columns(_rows="count(*)", _mean="avg(_x)", _spread="stddev_pop(_x)"),
            *named_columns(_frauds="sum(_y)", _fraud_x="sum(_y * _x)"),
        )
    )

    def fit_group(bins: pd.DataFrame) -> pd.DataFrame:
        points = np.concatenate(
            [bins["_mean"] - bins["_spread"], bins["_mean"] + bins["_spread"]]
        )
        fraud_sums = bins[["_frauds", "_fraud_x"]].sum().to_numpy(float)
        intercept, slope = _maximise_likelihood(
            points, np.tile(bins["_rows"] / 2, 2), fraud_sums
        )
        return bins.iloc[:1][list(keys)].assign(
            row_count=bins["_rows"].sum(),
            fraud_rows=bins["_frauds"].sum(),
            intercept=intercept,
            slope=slope,
        )

    schema = StructType(
        [bins_df.schema[key] for key in keys] + StructType.fromDDL(_FIT_SCHEMA).fields
    )
    return bins_df.groupBy(*group_cols).applyInPandas(fit_group, schema)


def _maximise_likelihood(
    points: np.ndarray, weights: np.ndarray, fraud_sums: np.ndarray
) -> np.ndarray:
    """Maximise the penalised log likelihood using Newton's method with backtracking on the gradient norm."""
    design_matrix = np.column_stack([np.ones_like(points), points])
    prior = np.array([0.0, 1.0])

    def derivatives(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probs = np.exp(-np.logaddexp(0, -design_matrix @ params))
        gradient = fraud_sums - design_matrix.T @ (weights * probs) - (params - prior)
        return gradient, (
            design_matrix.T * (weights * probs * (1 - probs))
        ) @ design_matrix + np.eye(2)

    coef = prior
    for _ in range(_NEWTON_STEPS):
        gradient, neg_hessian = derivatives(coef)
        step = np.linalg.solve(neg_hessian, gradient)
        while np.abs(step).max() > 1e-12 and np.linalg.norm(
            derivatives(coef + step)[0]
        ) >= np.linalg.norm(gradient):
            step /= 2
        coef = coef + step
        if np.abs(step).max() <= 1e-12:
            return coef
    raise ArithmeticError("the logistic fit did not converge")


def fit_isotonic(
    df: DataFrame, score_col: str, label_col: str, fan_in: int = 64
) -> DataFrame:
    """Fit an isotonic regression of the label on the score: the least-squares non-decreasing step function.

    The pool adjacent violators algorithm (PAVA) gives the same result for any merge order, so each task
    pools one range partition of scores. The few remaining steps are tree-reduced, ``fan_in`` partitions at a time.

    Returns:
        One row per step: ``step_number``, ``min_score``, ``max_score``, ``row_count``, ``fraud_rows``.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    steps = (
        df.selectExpr(
            f"DOUBLE({quoted(score_col)}) AS min_score", f"{quoted(label_col)} AS label"
        )
        .groupBy("min_score")
        .agg(
            *named_columns(
                max_score="min_score", row_count="count(*)", fraud_rows="sum(label)"
            )
        )
        .repartitionByRange("min_score")
        .sortWithinPartitions("min_score")
        .mapInPandas(_pool_violators_in_batches, _STEP_SCHEMA)
        .selectExpr("*", "spark_partition_id() AS part")
    )
    while num_partitions > fan_in:
        steps = _merge_ranges(steps, f"part DIV {fan_in}")
        num_partitions = math.ceil(num_partitions / fan_in)
    return _merge_ranges(steps, "0L").drop("part")


def _merge_ranges(steps: DataFrame, partition_expr: str) -> DataFrame:
    """Group score ranges by ``partition_expr``, their new ``part`` number, and pool each group's steps."""
    grouped = steps.selectExpr(*_STEP_COLUMNS, f"{partition_expr} AS part").groupBy(
        "part"
    )
    return grouped.applyInPandas(
        _pool_partition_steps, f"step_number int, {_STEP_SCHEMA}, part bigint"
    )


def _pool_violators_in_batches(
    batches: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Run PAVA over batches in ascending score order, holding only one batch and the pooled steps in memory."""
    pooled = []
    for batch in batches:
        pooled = [_pool_adjacent_violators(pd.concat([*pooled, batch[_STEP_COLUMNS]]))]
    yield from pooled


def _pool_adjacent_violators(steps: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent steps until their fraud rates are strictly increasing.

    Each pass merges all non-increasing runs at once. Rates are compared by integer cross-multiplication.
    """
    min_scores, max_scores, counts, frauds = (
        steps[column].to_numpy() for column in _STEP_COLUMNS
    )
    while True:
        # The products may overflow, but their difference is exact wherever floats are too imprecise to give its sign.
        float_diff = (
            frauds[1:].astype(float) * counts[:-1]
            - frauds[:-1].astype(float) * counts[1:]
        )
        int_diff = frauds[1:] * counts[:-1] - frauds[:-1] * counts[1:]
        starts = np.flatnonzero(
            np.append(
                True,
                np.where(np.abs(float_diff) < 2.0**62, int_diff > 0, float_diff > 0),
            )
        )
        if len(starts) == len(min_scores):
            return pd.DataFrame(
                dict(zip(_STEP_COLUMNS, (min_scores, max_scores, counts, frauds)))
            )
        min_scores = min_scores[starts]
        max_scores = np.maximum.reduceat(max_scores, starts)
        counts = np.add.reduceat(counts, starts)
        frauds = np.add.reduceat(frauds, starts)


def _pool_partition_steps(steps: pd.DataFrame) -> pd.DataFrame:
    pooled = _pool_adjacent_violators(steps.sort_values("min_score"))
    return pooled.assign(step_number=pooled.index + 1, part=steps["part"].iloc[0])
