"""Backfill parallelism scales with input size, and the session config is restored afterwards."""

from __future__ import annotations

from pathlib import Path

import pytest

from scorevigil import session, version5
from scorevigil.jobs import backfill
from scorevigil.storage import snapshot
from tests.compare import query_duckdb, assert_same_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_backfill_scales_scan_and_shuffle_partitions_with_source_size(
    spark, awkward, monkeypatch
):
    def get_partition_counts() -> tuple[int, int]:
        return spark.read.parquet(
            str(decisions_path)
        ).rdd.getNumPartitions(), session.get_shuffle_partitions(spark)

    def record_partition_counts(
        loans, run_dates, original_fn=backfill.periods_as_known
    ):
        counts_during.extend(get_partition_counts())
        return original_fn(loans, run_dates)

    decisions_path = Path(awkward, "fraud_decisions.parquet")
    counts_before = get_partition_counts()
    counts_during = []
    monkeypatch.setattr(
        session, "FILE_BYTES_PER_TASK", decisions_path.stat().st_size // 10
    )
    monkeypatch.setattr(backfill, "periods_as_known", record_partition_counts)
    history_df = version5.period_report_backfill(spark, awkward)
    assert (
        max(counts_before) < 10 <= min(counts_during)
        and get_partition_counts() == counts_before
    )
    assert_same_rows(history_df, query_duckdb(awkward, "FROM $period_report_backfill"))


def test_small_tasks_keeps_smaller_partition_sizes_and_restores_config_on_failure(
    spark,
):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    isolated_spark.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1g")
    isolated_spark.conf.set("spark.sql.shuffle.partitions", 500)
    original_conf = isolated_spark.conf.getAll
    with pytest.raises(InterruptedError), session.small_tasks(isolated_spark.range(0)):
        assert (
            int(isolated_spark.conf.get(MAX_PARTITION_BYTES_KEY)) == 1 << 20
            and session.get_shuffle_partitions(isolated_spark) == 500
        )
        assert (
            int(isolated_spark.conf.get(ADVISORY_PARTITION_SIZE_KEY))
            == session.SHUFFLE_BYTES_PER_TASK
        )
        raise InterruptedError
    assert isolated_spark.conf.getAll == original_conf


def test_unknown_or_estimated_input_size_does_not_add_partitions(spark):
    ids_df = spark.range(10_000)
    num_partitions = session.get_shuffle_partitions(spark)
    with session.small_tasks(
        snapshot(ids_df.join(ids_df, "id")).union(
            spark.createDataFrame([(1,)], "id bigint")
        )
    ):
        assert session.get_shuffle_partitions(spark) == num_partitions
