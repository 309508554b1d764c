"""High-cardinality aggregations whose partition size is independent of the input size.

Spark sizes partitions by compressed bytes. Ids and counts take dozens of times more space in a hash table, so
partitions here are sized by row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorevigil.functions.sql import named_columns, quoted


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with at least one per core."""
    return max(-(-row_count // rows_per_task), spark.sparkContext.defaultParallelism)


def sum_by_key_partitioned(
    df: DataFrame, keys: Sequence[str], sums: Mapping[str, str], num_partitions: int
) -> DataFrame:
    """Sum the named expressions per group, spreading the groups about evenly over ``num_partitions`` partitions.

    The first stage salts each key with its input partition id and computes partial sums. This distributes a hot key
    across tasks and reduces it to one row per input partition before the final aggregation.
    """
    group_keys = [quoted(key) for key in keys]
    salted_df = df.selectExpr("*", "spark_partition_id() AS _origin").repartition(
        num_partitions, *group_keys, "_origin"
    )
    partial_df = salted_df.groupBy(*group_keys, "_origin").agg(
        *named_columns(**{name: f"sum({value})" for name, value in sums.items()})
    )
    return (
        partial_df.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(*named_columns(**{name: f"sum({name})" for name in sums}))
    )
