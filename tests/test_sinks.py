"""Tests for versioned tables and the shared storage folder."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from scorevigil.sinks.stored_table import VersionedTable
from scorevigil.storage import new_temp_path, get_shared_folder
from tests.compare import physical_plan

SCHEMA = "id bigint, name string"


@pytest.fixture
def report(spark):
    rows = [(date(2020, 1, 6), 0.1 + 0.2, None), (date(2020, 1, 13), 1e-7, 0.0)]
    return spark.createDataFrame(
        rows, "week date, recall double, `odd, name` double"
    ).coalesce(1)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["id"], compact_after=3
    )


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_supports_upserts_deletes_and_time_travel(table, rows):
    assert content(table.read()) == []
    table.commit(rows((1, "a"), (2, "b"), (3, "c")), 0)
    table.commit(
        rows((2, None), (3, "gone"), (4, "d")), 1, delete_where="name <=> 'gone'"
    )
    assert content(table.read()) == [(1, "a"), (2, None), (4, "d")]
    assert content(table.read(before=1)) == [(1, "a"), (2, "b"), (3, "c")]
    assert content(
        table.read(matching=rows((2, ""), (2, ""), (3, "")).select("id"))
    ) == [(2, None)]
    assert table.next_version() == 2


@pytest.mark.parametrize(("first", "later", "scans"), [(5000, 10, 3), (10, 5000, 1)])
def test_changes_larger_than_base_version_are_scanned_once(
    spark, table, first, later, scans
):
    def make_df(row_count, name):
        return spark.range(row_count, numPartitions=1).selectExpr(
            "nullif(id, 0) AS id", f"'{name}' AS name"
        )

    table.commit(make_df(first, "first"), 0)
    table.commit(
        make_df(later, "later").filter("NOT id <=> 1"), 1, delete_where="id <=> 2"
    )
    expected = {
        key or None: "later" if key < later and key != 1 else "first"
        for key in range(5000)
        if key != 2
    }
    assert physical_plan(table.read()).count("FileScan") == scans
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        expected.items(), key=str
    )


def test_commit_is_idempotent_per_version(table, rows):
    table.commit(rows((1, "a")), 0)
    table.commit(rows((1, "again"), (2, "b")), 0)
    assert content(table.read()) == [(1, "a")]


def test_write_without_commit_marker_is_ignored_and_retryable(table, rows, tmp_path):
    table.commit(rows((1, "a")), 0)
    uncommitted_df = rows((1, "half")).selectExpr(
        "*", "1L AS _version", "FALSE AS _deleted"
    )
    uncommitted_df.write.parquet(f"{tmp_path}/table/1-changes")
    assert (content(table.read()), table.next_version()) == ([(1, "a")], 1)
    table.commit(rows((2, "b")), 1)
    assert content(table.read()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("partition_by", [None, "id"])
def test_retried_commit_neither_deletes_nor_reads_orphan_files(
    spark, rows, tmp_path, partition_by
):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["id"], partition_by=partition_by
    )
    orphan_df = rows((9, "stray")).selectExpr(
        "*", "0L AS _version", "FALSE AS _deleted"
    )
    orphan_df.write.parquet(f"{tmp_path}/0-changes")
    orphan_paths = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="stop"):
        table.commit(rows((1, "a")).filter("raise_error('stop') IS NULL"), 0)
    for name in ("a", "again"):
        table.commit(rows((1, name)), 0)
    orphan_df.write.parquet(f"{tmp_path}/0-changes", "append")
    assert content(table.read()) == content(table.written_in(0)) == [(1, "a")]
    assert table.next_version() == 1 and orphan_paths < set(tmp_path.rglob("*"))


def test_reconcile_writes_only_changed_rows(table, rows):
    table.replace(rows((1, None), (2, "b"), (3, "c")), 0)
    table.reconcile(table.read(), rows((1, None), (2, "B"), (4, "d")), 1)
    assert content(table.written_in(1)) == [(2, "B"), (4, "d")]
    assert content(table.read()) == [(1, None), (2, "B"), (4, "d")]


def test_compaction_preserves_rows_and_reduces_files_read(table, rows):
    for version in range(5):
        table.commit(rows((version % 3, str(version))), version)
    assert content(table.read()) == [(0, "3"), (1, "4"), (2, "2")]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "3-whole",
        "4-changes",
    }
    assert content(table.read(before=2)) == [(0, "0"), (1, "1")]


def test_compaction_bounds_folders_read_for_table_without_keys(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", compact_after=3)
    for version in [*range(18), *range(17, 29)]:
        table.commit(spark.range(version, version + 1, numPartitions=1), version)
        assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 6
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "26-since0",
        "27-changes",
        "28-changes",
    }
    for before_version in (29, 27, 14):
        assert content(table.read(before=before_version)) == content(
            spark.range(before_version)
        )


def test_temp_paths_are_under_session_shared_folder(spark):
    app_folder = f"{spark.conf.get('spark.checkpoint.dir')}/scorevigil-{spark.sparkContext.applicationId}"
    assert new_temp_path(spark, "job").startswith(f"{app_folder}/job-")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
