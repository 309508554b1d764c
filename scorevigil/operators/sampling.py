"""Top-N selection per group and stratified random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorevigil.functions.sql import named_columns, quoted
from scorevigil.operators.joins import null_safe_join
from scorevigil.storage import snapshot


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows of each group under an ``ORDER BY`` clause, numbered in ``rank_column``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each task keeps only its
    local top rows per group, so large groups do not cause skew.
    """
    window = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_by}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_column}").filter(
        f"{rank_column} <= {n}"
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows without replacement from each stratum, keeping all rows of smaller strata.

    The sample depends only on the seed and the unique ``id_column``, so it is stable across retries and changes
    in row order. Adds ``draw_number``, ``stratum_rows`` and the sampling ``weight`` that makes totals unbiased.
    """
    df = snapshot(df)
    hash_order = f"xxhash64({int(seed)}L, {quoted(id_column)}), {quoted(id_column)}"
    sizes_df = df.groupBy(*map(quoted, strata)).agg(
        *named_columns(stratum_rows="count(*)")
    )
    sample_df = null_safe_join(
        top_n_per_group(df, strata, hash_order, size, "draw_number"), sizes_df, strata
    )
    return sample_df.selectExpr(
        "*", f"stratum_rows / least(stratum_rows, {size}) AS weight"
    )
