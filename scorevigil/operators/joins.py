"""Joins and row replication that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scorevigil.functions.sql import quoted

MAX_LOCAL_COPIES = 16
COPIES_PER_BLOCK = 65_536


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    where: str = "TRUE",
    colocated: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table on an integer key that may be heavily skewed in ``df``.

    Adaptive query execution splits a hot key only if both sides are shuffled for the join itself, and a
    lookup table just grouped by that key would not be. Joining on the key's bitwise complement forces a
    separate shuffle. Spark still broadcasts either side if it is small enough.

    Set ``colocated`` to skip that shuffle when both sides are co-partitioned by the key and known to have no hot keys.
    """
    renamed_df = lookup_df.withColumnRenamed(key, "_detail_key")
    key_condition = f"{key} = _detail_key" if colocated else f"~{key} = ~_detail_key"
    return df.join(renamed_df, expr(f"{key_condition} AND ({where})"), how).drop(
        "_detail_key"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def replicate_rows(df: DataFrame, count_col: str, key: str) -> DataFrame:
    """Replicate each row the number of times given in ``count_col`` (at least 1).

    The first ``MAX_LOCAL_COPIES`` are generated in the row's own partition, so typical rows are not shuffled and no
    task grows by more than that factor. Remaining copies are generated in blocks, repartitioned by ``key`` and offset.
    """
    local_df = df.selectExpr("*", f"least({count_col}, {MAX_LOCAL_COPIES}) AS _block")
    offsets_expr = f"explode(sequence({MAX_LOCAL_COPIES}, {count_col} - 1, {COPIES_PER_BLOCK})) AS _made"
    blocks_df = (
        df.filter(f"{count_col} > {MAX_LOCAL_COPIES}")
        .selectExpr("*", offsets_expr)
        .repartition(key, "_made")
    )
    overflow_df = blocks_df.selectExpr(
        "* EXCEPT (_made)", f"least({count_col} - _made, {COPIES_PER_BLOCK}) AS _block"
    )
    replicated_df = local_df.union(overflow_df).selectExpr(
        "*", "explode(array_repeat(TRUE, INT(_block))) AS _copy"
    )
    return replicated_df.drop(count_col, "_block", "_copy")
