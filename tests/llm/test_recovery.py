from __future__ import annotations

import pytest

from scorevigil.llm import queries
from tests.compare import assert_same_rows

QUERIES = [
    queries.balanced_shards,
    queries.packed_documents,
    queries.embedding_neighbours,
    queries.archived_pages,
    queries.embedding_codes,
    queries.deduplicated_bytes,
]


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    result_df = query(spark, str(data_dir / "sf0.001"))
    expected = result_df.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)
