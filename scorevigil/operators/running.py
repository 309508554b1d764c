"""Exact running totals that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from scorevigil.functions.sql import named_columns, quoted
from scorevigil.operators.spreading import estimate_task_count
from scorevigil.storage import snapshot


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    band_expr: str,
    counts: Mapping[str, str],
    sums: Mapping[str, str] | None = None,
    descending: bool = False,
    only: str | None = None,
    tasks: int | None = None,
    placed: bool = False,
) -> DataFrame:
    """Aggregate by group and sort key, and compute cumulative sums within each group.

    Rows are first aggregated to one per sort key, which collapses ties, plus one subtotal per band.
    These detail rows are accumulated within their band, and the subtotals within their group. Each
    detail row is then offset by the total of the preceding bands. A window partition holds only one
    band or one group's subtotals. The input is read once and no join is needed.

    Args:
        keys: the grouping columns; null is treated as a regular key value.
        order_by: the columns that form the sort key. They must not be null.
        band_expr: an expression that buckets the sort key into ranges. It must be non-decreasing in the sort key.
        counts: expressions to sum and accumulate, keyed by output name.
        sums: expressions to sum per sort key without accumulating, keyed by output name.
        only: a predicate on the sums. Detail rows that fail it count towards the totals but are dropped
            before the last shuffle. When set, the subtotals are also returned, as rows with a null sort key.
        tasks: distribute the bands round-robin over this many partitions; ``band_expr`` must then be of type int.
            Otherwise Spark coalesces them into partitions by compressed size.
        placed: use instead of ``tasks`` when the input is already partitioned by band. Detail rows are then
            accumulated within their existing partitions, and those that fail ``only`` are never shuffled.

    Returns:
        One row per group and sort key with every sum and, for each of ``counts``,
        ``<name>_through`` (the inclusive running total) and ``<name>_total`` (the group total).
    """
    measures = {**counts, **(sums or {})}
    group_keys = [quoted(key) for key in keys]
    sort_keys = [quoted(column) for column in order_by]
    band_keys = [*group_keys, "_band"]
    banded_df = df.selectExpr("*", f"{band_expr} AS _band")
    sum_exprs = {name: f"sum({value})" for name, value in measures.items()}
    partition_by = ", ".join([*group_keys, "IF(_subtotal, NULL, _band)"])
    if tasks or placed:
        # Grouping sets would discard the partitioning by band and trigger another shuffle.
        partitioned_df = (
            banded_df.repartitionById(tasks, "_band") if tasks else banded_df
        )
        exploded_df = partitioned_df.selectExpr(
            "*", "explode(array(FALSE, TRUE)) AS _subtotal"
        )
        masked_sort_keys = named_columns(
            **{column: f"IF(_subtotal, NULL, {quoted(column)})" for column in order_by}
        )
        agg_df = exploded_df.groupBy(*band_keys, *masked_sort_keys, "_subtotal").agg(
            *named_columns(**sum_exprs)
        )
    else:
        grouped = banded_df.groupingSets(
            [band_keys + sort_keys, band_keys], *band_keys, *sort_keys
        )
        agg_df = grouped.agg(*named_columns(_subtotal="grouping_id() > 0", **sum_exprs))
    if tasks:
        task_expr = f"IF(_subtotal, hash({partition_by}), _band) AS _task"
        agg_df = agg_df.selectExpr("*", task_expr).repartitionById(tasks, "_task")
        partition_by = f"{partition_by}, _task"

    ordering = ", ".join(
        f"{column} {'DESC' if descending else 'ASC'}"
        for column in ["_band", *sort_keys]
    )
    frame_prefix = f"ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    window_prefix = f"PARTITION BY {partition_by} {frame_prefix}"
    running_exprs = {
        name: f"sum({name}) OVER ({window_prefix} CURRENT ROW)" for name in counts
    }
    if placed:
        band_window = (
            f"PARTITION BY {', '.join(band_keys)}, _subtotal {frame_prefix} CURRENT ROW"
        )
        agg_df = agg_df.selectExpr(
            "*",
            *(
                f"sum({name}) OVER ({band_window}) AS _{name}_in_band"
                for name in counts
            ),
        )
        agg_df = agg_df.filter(f"_subtotal OR {only or 'TRUE'}")
        running_exprs = {
            name: f"IF(_subtotal, {expr}, _{name}_in_band)"
            for name, expr in running_exprs.items()
        }
    cumulative_df = agg_df.selectExpr(
        "*",
        *(f"{expr} AS _{name}_run" for name, expr in running_exprs.items()),
        *(
            f"sum({name}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS _{name}_all"
            for name in counts
        ),
    )

    def subtotal_expr(value: str) -> str:
        return f"max(IF(_subtotal, {value}, NULL)) OVER (PARTITION BY {', '.join(band_keys)})"

    if only:
        cumulative_df = cumulative_df.filter(f"_subtotal OR {only}")
    totals_df = cumulative_df.selectExpr(
        "_subtotal",
        *group_keys,
        *sort_keys,
        *measures,
        *(
            f"_{name}_run + {subtotal_expr(f'_{name}_run - {name}')} AS {name}_through"
            for name in counts
        ),
        *(f"{subtotal_expr(f'_{name}_all')} AS {name}_total" for name in counts),
    )
    return (totals_df if only else totals_df.filter("NOT _subtotal")).drop("_subtotal")


def running_totals_by_score(
    df: DataFrame,
    keys: Sequence[str],
    score_column: str,
    counts: Mapping[str, str],
    sums: Mapping[str, str] | None = None,
    descending: bool = False,
    only: str | None = None,
    placed: bool = False,
) -> DataFrame:
    """Compute ``running_totals`` ordered by score. Set ``placed`` if ``range_partition_scores`` was already applied."""
    if placed:
        return running_totals(
            df,
            keys,
            [score_column],
            "_slice",
            counts,
            sums,
            descending,
            only,
            placed=True,
        )
    banded_df = range_partition_scores(
        df, keys, score_column, {**counts, **(sums or {})}
    )
    counts, sums = (
        {name: name for name in measures or ()} for measures in (counts, sums)
    )
    return running_totals(
        banded_df, keys, [score_column], "_slice", counts, sums, descending, only
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], column: str, name: str = "median"
) -> DataFrame:
    """Compute the exact median of each group's non-null values as a double. All-null groups are omitted.

    Unlike Spark's built-in ``median``, this does not collect all distinct values of a group in one task.
    """
    value = quoted(column)
    cumulative_df = running_totals_by_score(
        df.filter(f"{value} IS NOT NULL"), keys, column, {"_values": "1"}
    )
    lower, upper = (
        f"min(IF(2 * _values_through {op} _values_total, {value}, NULL))"
        for op in (">=", ">")
    )
    return cumulative_df.groupBy(*map(quoted, keys)).agg(
        *named_columns(**{name: f"DOUBLE({lower} / 2 + {upper} / 2)"})
    )


def range_partition_scores(
    df: DataFrame,
    keys: Sequence[str],
    score_column: str,
    measures: Mapping[str, str],
    apart: Sequence[str] = (),
    band_rows: int | None = None,
) -> DataFrame:
    """Sum the measures by group and score, then range-partition into similarly sized bands numbered in ``_slice``.

    Range boundaries are sampled from the distinct scores, so bands stay balanced even when the scores are skewed.
    Sampling reads the aggregation's shuffle output and does not recompute the input.

    Args:
        apart: extra grouping columns. They are not part of the range key, so each score still falls in one band.
        band_rows: the target row count per band, with one partition per band. The sums are materialized so they
            can be counted. If omitted, Spark sizes the bands by compressed bytes.
    """
    range_keys = [*map(quoted, keys), quoted(score_column)]
    sum_exprs = named_columns(
        **{name: f"sum({value})" for name, value in measures.items()}
    )
    agg_df = df.groupBy(*range_keys, *map(quoted, apart)).agg(*sum_exprs)
    if not band_rows:
        return agg_df.repartitionByRange(*range_keys).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    agg_df = snapshot(agg_df)
    num_partitions = estimate_task_count(df.sparkSession, agg_df.count(), band_rows)
    banded_df = agg_df.repartitionByRange(num_partitions, *range_keys).selectExpr(
        "*", "spark_partition_id() AS _slice"
    )
    return banded_df.repartitionById(num_partitions, "_slice")


def range_partition_rows(df: DataFrame, *order_by: str) -> DataFrame:
    """Split rows into similarly sized range partitions on ``order_by``, with the partition id in ``slice``.

    Range boundaries are sampled from the data, so a group with most of the rows spans most of the
    partitions. Sampling takes an extra pass, so the input is materialized first. The boundaries are
    non-deterministic across executions, so a plan must use the result only once.
    """
    return (
        snapshot(df)
        .repartitionByRange(*order_by)
        .selectExpr("*", "spark_partition_id() AS slice")
    )
