"""Contiguous, size-balanced sharding using prefix sums, implemented entirely in Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from scorevigil.functions.sql import named_columns, quoted
from scorevigil.storage import snapshot


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    size_expr: str,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Order rows by ``order_by`` and split them into ``num_shards`` contiguous shards of similar byte size.

    ``size_expr`` is a SQL expression for a row's size in bytes. Each row goes to the shard containing its middle
    byte, so a shard deviates from the target size by at most the size of the largest row. Adds ``shard``, ``slot``
    (the row's consecutive, zero-based index in its shard) and ``byte_offset`` (its offset in that shard),
    overwriting existing columns with those names.

    Nulls sort last. Tied and duplicate rows each get their own slot and may fall on either side of a shard
    boundary. A size that is null or below 1 counts as 1. A very large row can leave shards it spans empty.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    assigned = _with_prefix_sums(
        _range_partition(rows, size_expr, order_by)
    ).selectExpr(
        "*",
        f"INT(CAST(2 * bytes_before + size AS DECIMAL(38, 0)) * {num_shards} DIV (2 * all_bytes)) AS shard",
    )
    starts = assigned.groupBy("shard").agg(
        *named_columns(first_row="min(rows_before)", first_byte="min(bytes_before)")
    )
    output_row = (
        col("original")
        .withField("shard", col("shard"))
        .withField("slot", expr("rows_before - first_row"))
        .withField("byte_offset", expr("bytes_before - first_byte"))
    )
    return (
        assigned.join(broadcast(starts), "shard")
        .select(output_row.alias("marked"))
        .select("marked.*")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with files and rows ordered by slot."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(output_dir)


def _range_partition(
    rows: DataFrame, size_expr: str, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows by a unique sort key, ``place``, and add each row's partition id.

    Unique sort keys let a skewed value span several partitions. Row ids and range boundaries would change on
    recomputation, so each is materialised before it is used downstream.
    """
    sort_fields = "".join(
        f"{quoted(column)} IS NULL, {quoted(column)}, " for column in order_by
    )
    keyed = rows.selectExpr(
        "struct(*) AS original",
        f"greatest(BIGINT({size_expr}), 1) AS size",
        f"struct({sort_fields}monotonically_increasing_id()) AS place",
    )
    return snapshot(
        snapshot(keyed)
        .repartitionByRange("place")
        .withColumn("part", spark_partition_id())
    )


def _with_prefix_sums(partitioned: DataFrame) -> DataFrame:
    """Add exclusive prefix sums of rows and bytes. The global window only sees one row of totals per partition."""
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    totals = partitioned.groupBy("part").agg(
        *named_columns(part_rows="count(*)", part_bytes="sum(size)")
    )
    offsets = totals.selectExpr(
        "part",
        f"coalesce(sum(part_rows) OVER (ORDER BY part {preceding_frame}), 0) AS row_base",
        f"coalesce(sum(part_bytes) OVER (ORDER BY part {preceding_frame}), 0) AS byte_base",
        "sum(part_bytes) OVER () AS all_bytes",
    )
    partition_window = f"OVER (PARTITION BY part ORDER BY place {preceding_frame})"
    return partitioned.join(broadcast(offsets), "part").selectExpr(
        "original",
        "size",
        "all_bytes",
        f"row_base + count(*) {partition_window} AS rows_before",
        f"byte_base + coalesce(sum(size) {partition_window}, 0) AS bytes_before",
    )
