"""Skew-safe lookback and lookahead over each key's time series, without a window over all rows of a key.

Rows are range-partitioned by key and time into evenly sized slices. Only the key at a slice boundary can continue
into the next slice, so each slice carries over a single row, regardless of how skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from scorevigil.functions.sql import named_columns
from scorevigil.storage import snapshot


def with_earlier_maxima(
    df: DataFrame, key: str, time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``earlier_<column>``, the maximum over the key's earlier rows. (key, time) must be unique and non-null."""
    return _with_running_extrema(
        df,
        key,
        time_column,
        {f"earlier_{column}": column for column in columns},
        forwards=True,
    )


def with_next_time(df: DataFrame, key: str, time_column: str, name: str) -> DataFrame:
    """Add the key's next time as column ``name``, null on its last row. (key, time) must be unique and non-null."""
    return _with_running_extrema(
        df, key, time_column, {name: time_column}, forwards=False
    )


def _with_running_extrema(
    df: DataFrame,
    key: str,
    time_column: str,
    sources: Mapping[str, str],
    forwards: bool,
) -> DataFrame:
    """Add per-key running maxima over earlier rows if ``forwards``, otherwise running minima over later rows."""
    first_agg, last_agg, merge_fn, direction = (
        ("min", "max", "greatest", "ASC")
        if forwards
        else ("max", "min", "least", "DESC")
    )

    def extremum_expr(value: str, partition_by: str, order_by: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{last_agg}({value}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    partitioned_df = snapshot(
        df.repartitionByRange(key, time_column).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    last_key_exprs = {
        name: f"{last_agg}(struct({key}, {column})).{column}"
        for name, column in sources.items()
    }
    bounds_df = partitioned_df.groupBy("_slice").agg(
        *named_columns(
            _edges=f"array({first_agg}({key}), {last_agg}({key}))", **last_key_exprs
        )
    )
    bounds_df = bounds_df.selectExpr("*", f"posexplode(_edges) AS (_leaves, {key})")
    carry_exprs = (
        f"{extremum_expr(f'IF(_leaves = 1, {name}, NULL)', key, f'_slice {direction}, _leaves')}"
        for name in sources
    )
    carry_df = bounds_df.select(
        "_slice", key, "_leaves", *named_columns(**dict(zip(sources, carry_exprs)))
    ).filter("_leaves = 0")

    # There is one carry-over row per slice, so the broadcast size is bounded by the number of partitions.
    joined_df = partitioned_df.join(broadcast(carry_df), ["_slice", key], "left")
    local_exprs = {
        name: extremum_expr(column, f"{key}, _slice", f"{time_column} {direction}")
        for name, column in sources.items()
    }
    return joined_df.selectExpr(
        *df.columns,
        *(
            f"{merge_fn}({name}, {value}) AS {name}"
            for name, value in local_exprs.items()
        ),
    )
