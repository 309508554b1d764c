"""Raking (iterative proportional fitting): reweight a sample to match a target population's marginal totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from scorevigil.functions.sql import literal, named_columns, quoted
from scorevigil.operators.joins import null_safe_join
from scorevigil.storage import store


def rake(cells_df: DataFrame, attributes: Sequence[str], sweeps: int = 20) -> DataFrame:
    """Compute the per-row ``weight`` for every cell that contains sample rows.

    Each sweep iterates over the attributes and scales the weights so that every value's total weight
    equals its target count. Values missing from the target get weight 0.

    A weight is the product of one factor per attribute, so the cells are materialized once and each
    sweep writes only its factors, one row per value of each attribute.

    Args:
        cells_df: one row per combination of ``attributes``, with row counts for the sample to weight
            (``sample_rows``) and for the target population (``target_rows``).
    """
    cells_df = store(
        cells_df.select(*map(quoted, attributes), "sample_rows", "target_rows"),
        "raking-cells",
    )
    factor_agg = named_columns(
        _factor="coalesce(try_divide(sum(target_rows), sum(weight * sample_rows)), 0)"
    )
    factors: dict[str, DataFrame] = {}
    for _ in range(sweeps):
        for attribute in attributes:
            factors.pop(attribute, None)
            factors[attribute] = (
                _apply_factors(cells_df, factors)
                .groupBy(quoted(attribute))
                .agg(*factor_agg)
            )
        factors = _materialize_factors(factors)
    return (
        _apply_factors(cells_df, factors)
        .filter("sample_rows > 0")
        .select(*map(quoted, attributes), "weight")
    )


def _materialize_factors(factors: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    tagged_dfs = (
        factor_df.selectExpr("*", f"{literal(name)} AS _attribute")
        for name, factor_df in factors.items()
    )
    stored_df = store(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs),
        "raking-factors",
    )
    return {
        name: stored_df.filter(f"_attribute = {literal(name)}").select(
            quoted(name), "_factor"
        )
        for name in factors
    }


def _apply_factors(cells_df: DataFrame, factors: Mapping[str, DataFrame]) -> DataFrame:
    weighted_df = cells_df.selectExpr("*", "1D AS weight")
    for attribute, factor_df in factors.items():
        joined_df = null_safe_join(weighted_df, factor_df, [attribute])
        weighted_df = joined_df.selectExpr(
            "* EXCEPT (weight, _factor)", "weight * _factor AS weight"
        )
    return weighted_df
