from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from scorevigil.llm import salting
from scorevigil.llm.components import connected_components
from scorevigil.llm.salting import auto_salted_join, salted_join, split_by_bloom_filter
from scorevigil.llm.warc import read_archives, restore_pages, write_archives
from tests.llm.corpora import count_values


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with AQE and automatic broadcast joins disabled, so Spark does not mitigate skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def max_partition_rows(df) -> int:
    return max(
        count_values(df.withColumn("task", spark_partition_id()), "task").values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(unaided, how):
    skewed_df = unaided.range(120_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 5000, 7)) AS key"
    )
    lookup_df = skewed_df.filter("key < 4900").groupBy("key").count()
    for joined_df in salted_join(
        skewed_df, lookup_df, ["key"], "count", how
    ), auto_salted_join(skewed_df, lookup_df, ["key"], how):
        assert count_values(joined_df, *joined_df.columns) == count_values(
            skewed_df.join(lookup_df, "key", how), *joined_df.columns
        )
        assert max_partition_rows(joined_df) < 15_000


@pytest.mark.parametrize(("words", "most"), [(1 << 21, 1300), (2, 20_000)])
def test_bloom_filter_split_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(salting, "MAX_FILTER_WORDS", words)
    candidates, unmatched = (
        count_values(df, "id")
        for df in split_by_bloom_filter(spark.range(20_000), spark.range(1000), "id")
    )
    assert candidates + unmatched == count_values(spark.range(20_000), "id")
    assert all(key >= 1000 for (key,) in unmatched) and len(candidates) <= most


def test_linked_hubs_form_one_component_without_partition_skew(unaided):
    edges_df = unaided.range(1, 60_000).selectExpr(
        "IF(id < 3, id - 1, id % 3) AS a", "id AS b"
    )
    components_df = connected_components(edges_df)
    assert list(count_values(components_df, "component").values()) == [60_000]
    assert max_partition_rows(components_df) < 12_000


def test_revisits_of_one_payload_are_written_and_restored_without_skew(
    unaided, tmp_path
):
    pages_df = unaided.range(20_000).selectExpr(
        "id AS page_id", "STRING(NULL) AS url", "'<p>Not found</p>' AS html"
    )
    write_archives(pages_df, str(tmp_path))
    records_df = read_archives(unaided, str(tmp_path))
    restored_df = restore_pages(records_df)
    actual = count_values(
        restored_df, "record_type", "original_page_id", "payload_bytes"
    )
    assert actual == {("response", None, 16): 1, ("revisit", 0, 16): 19_999}
    assert (
        max(count_values(records_df, "archive").values()) < 6000
        and max_partition_rows(restored_df) < 6000
    )
