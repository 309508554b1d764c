"""High-cardinality aggregations scale their partition count with input size and remain exact."""

from __future__ import annotations

import re

from scorevigil.operators.spreading import sum_by_key_partitioned
from scorevigil.plans import quality
from tests.compare import query_duckdb, assert_same_rows, physical_plan
from tests.lending import generate_edge_case_rows


def test_sums_are_exact_and_partitions_balanced_with_hot_key_and_nulls(spark):
    df = spark.range(9000, numPartitions=5).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    totals = (
        sum_by_key_partitioned(df, ["key"], {"size": "1"}, 20)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert {row.key: row.size for row in totals} == {
        0: 3000,
        None: 3000,
    } | dict.fromkeys(range(1, 9000, 3), 1)
    assert len(totals) == 3002 and all(
        100 < sum(row.task == partition_id for row in totals) < 200
        for partition_id in range(20)
    )


def test_source_checks_scale_partitions_with_row_count(spark, awkward, monkeypatch):
    monkeypatch.setattr(quality, "SOURCE_ROWS_PER_TASK", 200)
    checks_df = quality.source_quality_checks(spark, awkward)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM",
        physical_plan(checks_df),
    )
    assert (
        len(partition_counts) == 2
        and min(map(int, partition_counts))
        > len(generate_edge_case_rows()["fraud_decisions"]) / 200
    )
    assert_same_rows(checks_df, query_duckdb(awkward, "FROM $source_quality_checks"))
