"""Confidence intervals for recall and ROC AUC using the Poisson bootstrap (Chamandy et al., 2012).

Each resample gives every row a Poisson(1) weight. Rows that are equivalent for the metrics are sampled
together, and the sorted scores are split into blocks of bounded size with additive results. This avoids
replicating rows per resample or collecting a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scorevigil.config import PER_LOAN, Roles
from scorevigil.functions.sql import literal, named_columns, quoted
from scorevigil.operators.metrics import build_score_curve

FRAUD_ROWS_PER_BLOCK = 50_000
_BLOCK_RESULT_SCHEMA = (
    "block bigint, resample int, fraud double, clean double, caught double, wins double"
)


def bootstrap(
    df: DataFrame,
    keys: Sequence[str],
    roles: Roles = PER_LOAN,
    resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 0,
    block_size: int = FRAUD_ROWS_PER_BLOCK,
) -> DataFrame:
    """Compute ``recall`` and ``auc_roc`` with percentile intervals for each group that has both classes.

    Resamples that lack a class are skipped. Sampling does not depend on row order or partitioning.

    Returns:
        The keys, ``metric``, its exact ``estimate``, ``lower_bound`` and ``upper_bound``.
    """
    group_cols = [quoted(key) for key in keys]
    resample_cols = [*group_cols, "resample"]
    counts_df = _count_by_fraud_score(
        build_score_curve(df, keys, roles), group_cols, block_size, seed
    )
    schema = StructType(
        [counts_df.schema[key] for key in keys]
        + StructType.fromDDL(_BLOCK_RESULT_SCHEMA).fields
    )
    fraud_above_expr = f"sum(fraud) OVER (PARTITION BY {', '.join(resample_cols)} ORDER BY block) - fraud"
    metrics_df = (
        counts_df.groupBy(*group_cols, "block")
        .applyInPandas(
            lambda block_pdf: _resample_block(block_pdf, keys, resamples), schema
        )
        .selectExpr("*", f"{fraud_above_expr} AS fraud_above")
        .groupBy(*resample_cols)
        .agg(
            *named_columns(
                recall="try_divide(sum(caught), sum(fraud))",
                auc_roc="try_divide(sum(wins + fraud_above * clean), sum(fraud) * sum(clean))",
            )
        )
        .where("auc_roc IS NOT NULL")
        .unpivot(resample_cols, ["recall", "auc_roc"], "metric", "value")
    )
    return metrics_df.groupBy(*group_cols, "metric").agg(
        *named_columns(
            estimate="max(value) FILTER (WHERE resample = 0)",
            lower_bound=f"percentile(value, {literal((1 - confidence) / 2)}) FILTER (WHERE resample > 0)",
            upper_bound=f"percentile(value, {literal((1 + confidence) / 2)}) FILTER (WHERE resample > 0)",
        )
    )


def _count_by_fraud_score(
    curve_df: DataFrame, group_cols: Sequence[str], block_size: int, seed: int
) -> DataFrame:
    """Return one row per fraud score, counting clean rows ``tied`` with it and ``below`` it down to the next one."""
    counts_df = curve_df.groupBy(*group_cols, "fraud_rows_through").agg(
        *named_columns(
            caught="sum(true_positives)",
            missed="sum(fraud_rows - true_positives)",
            tied="sum(IF(fraud_rows > 0, clean_rows, 0))",
            below="sum(IF(fraud_rows > 0, 0, clean_rows))",
            block=f"fraud_rows_through DIV {block_size}",
        )
    )
    block_hash = f"xxhash64({', '.join([f'{int(seed)}L', *group_cols, 'block'])})"
    return counts_df.selectExpr("*", f"shiftrightunsigned({block_hash}, 1) AS seed")


def _resample_block(
    block_pdf: pd.DataFrame, keys: Sequence[str], resamples: int
) -> pd.DataFrame:
    """Return a block's counts and concordant pairs (``wins``) per resample. Resample 0 is the original data."""
    counts = (
        block_pdf.sort_values("fraud_rows_through")[
            ["caught", "missed", "tied", "below"]
        ]
        .to_numpy(float)
        .T
    )
    rng = np.random.default_rng(block_pdf["seed"].iloc[0])
    totals = []
    for resample in range(resamples + 1):
        tp, fn, tied, below = rng.poisson(counts).astype(float) if resample else counts
        fraud, clean = tp + fn, tied + below
        totals.append(
            (
                resample,
                fraud.sum(),
                clean.sum(),
                tp.sum(),
                fraud.cumsum() @ clean - fraud @ tied / 2,
            )
        )
    keys_pdf = (
        block_pdf[[*keys, "block"]].iloc[[0] * len(totals)].reset_index(drop=True)
    )
    return keys_pdf.join(
        pd.DataFrame(totals, columns=["resample", "fraud", "clean", "caught", "wins"])
    )
