"""Query plans retain the properties needed to run at scale."""

from __future__ import annotations

import re
from datetime import date

import numpy as np
import pytest

from scorevigil import Roles, version5
from scorevigil.config import FIRST_30_DAYS
from scorevigil.jobs import backfill
from scorevigil.operators import raking
from scorevigil.operators.binned import binned_aucs
from scorevigil.operators.joins import MAX_LOCAL_COPIES, replicate_rows
from scorevigil.operators.metrics import evaluate
from scorevigil.operators.periods import resolve_periods
from scorevigil.operators.running import range_partition_rows, range_partition_scores
from scorevigil.plans import (
    casework,
    decisions,
    estimates,
    quality,
    reports,
    segments,
    thresholds,
)
from scorevigil.plans.scoring import LABEL, scored_loans, scored_table
from scorevigil.sources.tables import Tables
from scorevigil.streaming.decisions import deduplicate_stream, deduplicate_locally
from scorevigil.version5 import SETTINGS
from tests.compare import query_duckdb, assert_same_rows, physical_plan

ROWS = 60_000


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables by disabling broadcast joins and lowering skew thresholds."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
        "spark.sql.maxMetadataStringLength": 1000,
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def hot_tables(large):
    """Build skewed tables in which one application and one customer account for a third of the loans and decisions."""
    ids_df = large.range(ROWS, numPartitions=6)
    skewed_key_expr = "IF(id % 3 = 0, 0, id)"
    timestamp_expr = "TIMESTAMP_NTZ '2019-01-01 00:00:00' + id * INTERVAL '1' SECOND"
    frames = {
        "loans": ids_df.selectExpr(
            "id",
            f"{skewed_key_expr} AS customer_application_id",
            f"{skewed_key_expr} AS customer_id",
            f"{timestamp_expr} AS created_date",
            *(
                f"NULL AS {column}"
                for column in ("status", "state", "payment_method", "loan_amount")
            ),
        ),
        "fraud_decisions": ids_df.selectExpr(
            "id",
            f"{skewed_key_expr} AS customer_application_id",
            f"{timestamp_expr} + INTERVAL 6 HOURS AS created_at",
            """concat('{"fraud/5.0.0":{"score":0.', id, '}}') AS model_scores""",
        ),
        "customer_applications": ids_df.selectExpr("id", "'card' AS product_type"),
        "customers": ids_df,
        "customer_fraud_reasons": ids_df.selectExpr(
            f"{skewed_key_expr} AS customer_id"
        ),
    }
    return Tables.of_frames(large, frames)


@pytest.mark.parametrize(
    "query",
    [
        decisions.rescoring_flips,
        decisions.latest_decisions,
        thresholds.review_queue_capture,
    ],
)
def test_results_match_duckdb_when_groups_span_partitions_without_broadcast(
    large, awkward, query
):
    assert_same_rows(
        query(large, awkward), query_duckdb(awkward, f"FROM ${query.__name__}")
    )


def test_hot_application_and_customer_keys_use_skew_joins(large, hot_tables):
    summary_df = scored_loans(large, hot_tables, SETTINGS, LABEL).selectExpr(
        "count(loan_id)", "max(created_date)"
    )
    assert summary_df.collect()[0][0] == ROWS
    assert len(re.findall(r"Join\(skew=true\)", physical_plan(summary_df))) == 2


def test_latest_decisions_avoids_join_explosion_on_hot_application(large, hot_tables):
    hot_key_rows = ROWS // 3
    total_count = (
        decisions.latest_decisions(large, hot_tables)
        .selectExpr("sum(decision_count)")
        .first()[0]
    )
    assert total_count == hot_key_rows * (hot_key_rows + 1) // 2 + ROWS - hot_key_rows


def test_metric_windows_subpartition_each_group(large, awkward):
    plan = physical_plan(reports.weekly_report(large, awkward))
    partition_specs = re.findall(r"\+- Window \[.*?\], \[([^\]]*)\]", plan)
    assert len(partition_specs) == 2
    assert all(len(columns.split(", ")) == 2 for columns in partition_specs)


def test_stream_deduplication_aggregates_before_shuffle(spark, tmp_path):
    spark.range(ROWS, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 0, id % 10) AS id"
    ).write.parquet(f"{tmp_path}/in")
    deduplicated_df = deduplicate_stream(
        spark.readStream.schema("id bigint").parquet(f"{tmp_path}/in")
    )
    writer = (
        deduplicated_df.writeStream.format("noop")
        .outputMode("update")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint")
    query.awaitTermination()
    pre_shuffle_plan = query._jsq.explainInternal(False).split(
        "Exchange hashpartitioning"
    )[1]
    assert "partial_min" in pre_shuffle_plan
    assert query.lastProgress["sink"]["numOutputRows"] == 10


def test_local_deduplication_emits_hot_id_once_per_partition_and_preserves_other_ids(
    spark,
):
    hot_id = 2**62
    df = spark.range(ROWS, numPartitions=2).selectExpr(
        f"{hot_id} + IF(id % 3 = 0, 0, id) AS id"
    )
    counts_by_id = dict(deduplicate_locally(df, "id").groupBy("id").count().collect())
    assert counts_by_id == {hot_id: 2} | {
        hot_id + offset: 1 for offset in range(ROWS) if offset % 3
    }


def test_range_partitioning_splits_single_key_across_partitions(large):
    df = large.range(ROWS).selectExpr("0 AS key", "xxhash64(id) AS position")
    assert (
        range_partition_rows(df, "key", "position")
        .groupBy("slice")
        .count()
        .agg({"count": "max"})
        .first()[0]
        < ROWS / 6
    )


def test_tightly_clustered_scores_partition_evenly_and_give_exact_aucs(large):
    row_count = 1_000_000
    clustered_df = large.range(row_count).selectExpr(
        "0.02D + id / 1E12 AS score_5",
        "INT(id * 7919 % 1000 < id / 5000) AS suspected_fraud",
        "0 AS prediction",
    )
    partition_sizes_df = (
        range_partition_scores(clustered_df, [], "score_5", {"loans": "1"})
        .groupBy("_slice")
        .count()
    )
    assert partition_sizes_df.agg({"count": "max"}).first()[0] < 2 * row_count / 16
    ids = np.arange(row_count)[::-1]
    is_fraud = ids * 7919 % 1000 < ids / 5000
    tp = np.cumsum(is_fraud)[is_fraud]
    fp = np.cumsum(~is_fraud)[is_fraud]
    expected = 1 - fp.mean() / np.sum(~is_fraud), np.mean(tp / (tp + fp))
    actual = evaluate(
        clustered_df, [], ["auc_roc", "auc_pr"], Roles(amount=None)
    ).first()
    assert tuple(actual) == pytest.approx(expected, rel=1e-12)


def test_resolve_periods_materializes_rows_and_finds_first_scored_day_in_one_job(spark):
    df = spark.range(10).selectExpr(
        "TIMESTAMP_NTZ '2019-01-01 23:00:00' + id * INTERVAL 1 DAY AS created_date",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN DOUBLE('NaN') ELSE 0.5D END AS score_5",
        "0 AS suspected_fraud",
        "0 AS prediction",
    )
    spark.sparkContext.setJobGroup("first day", "")
    _, periods = resolve_periods(
        df, {"first": FIRST_30_DAYS}, SETTINGS, Roles(amount=None)
    )
    spark.sparkContext.setJobGroup("other work", "")
    assert periods["first"].start == date(2019, 1, 3)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("first day")) == 1


def test_raking_writes_once_per_sweep(spark, monkeypatch):
    writes, original_store = [], raking.store
    monkeypatch.setattr(
        raking,
        "store",
        lambda rows, purpose: writes.append(purpose) or original_store(rows, purpose),
    )
    cells_df = spark.range(6).selectExpr(
        "id % 2 AS a", "STRING(id % 3) AS b", "1 AS sample_rows", "id AS target_rows"
    )
    raking.rake(cells_df, ["a", "b"], sweeps=2)
    assert len(writes) == 3


def earliest_decision_read(rows) -> str:
    return re.search(
        r"fraud_decisions\.parquet.*GreaterThan\(created_at,([\d-]+)",
        physical_plan(rows),
    )[1]


def test_recent_loan_reports_push_down_decision_date_filter(
    large, awkward, tmp_path, monkeypatch
):
    assert (
        earliest_decision_read(version5.date_range_report(large, awkward))
        == "2019-09-14"
    )
    assert (
        earliest_decision_read(version5.period_report_lagged(large, awkward))
        == "2019-09-15"
    )
    input_dfs = []
    original_fn = backfill.periods_as_known
    monkeypatch.setattr(
        backfill,
        "periods_as_known",
        lambda *args: input_dfs.append(args[0]) or original_fn(*args),
    )
    backfill.backfill_period_reports(
        large, awkward, str(tmp_path), SETTINGS, first_run=date(2020, 1, 13)
    )
    assert list(map(earliest_decision_read, input_dfs)) == ["2019-11-13"]


def test_flattening_does_not_shuffle_raw_json(large, awkward):
    post_shuffle_plan, shuffle_plan = physical_plan(
        decisions.decision_scores(large, awkward)
    ).split("Exchange")
    assert "model_scores" not in post_shuffle_plan + "".join(
        shuffle_plan.splitlines()[:2]
    )


def test_binned_auc_fallback_does_not_rescan_source(large):
    df = large.range(100).selectExpr(
        "0 AS key", "0.3D + id / 1E9 AS s", "INT(id >= 90) AS y", "0 AS prediction"
    )
    auc_df = binned_aucs(df, ["key"], Roles(label="y", score="s", amount=None))
    assert auc_df.first().auc_roc == 1 and "Range" not in physical_plan(auc_df)


def test_weekly_report_scans_each_source_once_with_pushdown_and_column_pruning(
    large, awkward
):
    plan = physical_plan(reports.weekly_report(large, awkward))
    scans = re.findall(
        r"FileScan parquet .*/(\w+)\.parquet.*PushedFilters: (.*), ReadSchema: struct<(.*)>",
        plan,
    )
    assert len(scans) == len({table for table, _, _ in scans}) == 6
    filters = {t: f for t, f, _ in scans}
    columns = {t: re.findall(r"(\w+):", c) for t, _, c in scans}
    assert (
        "GreaterThan(created_date" in filters["loans"]
        and "GreaterThan(created_at" in filters["fraud_decisions"]
    )
    assert columns["loans"] == [
        "customer_application_id",
        "customer_id",
        "created_date",
        "loan_amount",
    ]
    assert plan.count("parseJson") == 1 and "Broadcast" not in plan


def test_source_checks_scan_each_table_once_without_joins(large, awkward):
    plan = physical_plan(quality.source_quality_checks(large, awkward))
    tables = re.findall(r"FileScan parquet .*/(\w+)\.parquet", plan)
    assert len(tables) == len(set(tables)) == 7
    assert plan.count("Exchange") == 3 and "Join" not in plan


def test_subtotals_aggregate_before_explode(large, awkward):
    pre_explode_plan = physical_plan(segments.segment_drilldown(large, awkward)).split(
        "Generate explode([total"
    )[1]
    assert "Aggregate" in pre_explode_plan.splitlines()[1]


def test_subtotals_scale_partitions_with_loan_count_and_stay_exact(
    large, awkward, monkeypatch
):
    monkeypatch.setattr(segments, "CELLS_PER_TASK", 400, raising=False)
    report_df = segments.segment_drilldown(large, awkward)
    post_explode_plan = physical_plan(report_df).split("Generate explode([total")[0]
    shuffles = re.findall(r"Exchange \w+\(.*, (\d+)\), (\w+)", post_explode_plan)
    exploded_count = 8 * Tables.in_folder(large, awkward).read("loans").count()
    assert [
        origin for tasks, origin in shuffles[-3:] if int(tasks) >= exploded_count / 400
    ] == ["REPARTITION_BY_NUM"] * 3
    assert_same_rows(report_df, query_duckdb(awkward, "FROM $segment_drilldown"))


def test_replicate_rows_distributes_only_large_copy_counts(large):
    df = large.range(100, numPartitions=1).selectExpr(
        "id", f"IF(id = 0, 2000000, {MAX_LOCAL_COPIES}) AS copies"
    )
    replicated_df = replicate_rows(df, "copies", "id").selectExpr(
        "id = 0 AS many", "spark_partition_id() AS task"
    )
    partition_sizes = replicated_df.groupBy("many", "task").count().collect()
    assert [size for is_hot, _, size in partition_sizes if not is_hot] == [
        99 * MAX_LOCAL_COPIES
    ]
    assert sum(size for is_hot, _, size in partition_sizes if is_hot) == 2_000_000
    assert re.search(
        r"Exchange hashpartitioning\(id#\w+, _made", physical_plan(replicated_df)
    )


def test_scored_table_scans_decisions_once(large, awkward):
    scored_df = scored_table(large, awkward)
    scored_df.collect()
    executed_plan = physical_plan(scored_df)
    assert (
        executed_plan.count("fraud_decisions.parquet") <= 1
        and "isFinalPlan=true" in executed_plan
    )


@pytest.mark.parametrize("query", [casework.top_missed_fraud, casework.audit_sample])
def test_top_n_queries_apply_group_limit_before_shuffle(large, awkward, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(query(large, awkward))
    )


@pytest.mark.parametrize(
    "query",
    [decisions.rescoring_flips, casework.audit_sample, estimates.bootstrap_intervals],
)
def test_results_are_deterministic_after_shuffle_output_loss(spark, awkward, query):
    result_df = query(spark, awkward)
    expected = result_df.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)
