from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest

from scorevigil import build_session
from tests.lending import generate_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    fast_startup_flags = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{fast_startup_flags} -Duser.timezone=UTC -Dderby.system.home={temp_dir}",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # A half-hour offset and different DST transitions expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, duplicates, ties, hot keys and boundary timestamps."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write all source tables with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def mounted(spark, tmp_path) -> Iterator[tuple[str, Path]]:
    """Yield a schemeless path that exists only on the session's default file system, and its backing directory."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    mount_table = uuid.uuid4().hex
    top_level_dir = Path(*tmp_path.parts[:2])
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./mounted", tmp_path.as_uri()
    )
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link.{top_level_dir}",
        top_level_dir.as_uri(),
    )
    hadoop_conf.set("fs.defaultFS", f"viewfs://{mount_table}/")
    yield "/mounted", tmp_path
    hadoop_conf.set("fs.defaultFS", "file:///")
