from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scorevigil.llm.corpus import read_table
from scorevigil.storage import store
from tests.compare import physical_plan
from tests.llm.corpora import make_df, make_edge_case_docs, prose, count_values

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LEAK = prose("leak", 20)
BANNER = prose("banner", 10)
LONG = prose("near", 3000)
CLEAN_DOCS = [(doc_id, prose(doc_id, 30 + 5 * doc_id)) for doc_id in range(100)]
# Synthetic low-quality documents.
LOW_QUALITY_DOCS = [
    (doc_id, prose(doc_id, doc_id - 70).upper().replace(" ", "!! "))
    for doc_id in range(100, 160)
]
INJECTED_DOCS = [
    (200, f"{BANNER}\n{prose(200, 50)}"),
    (201, f"{prose(201, 50)}\n{BANNER}"),
    (202, LONG),
    (203, LONG + " more"),
    (204, f"{prose(204, 40)} {LEAK}"),
    (205, CLEAN_DOCS[5][1]),
    (206, CLEAN_DOCS[6][1]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS
    ]
    rows += [
        (*doc, None, None, None)
        for doc in make_edge_case_docs(prose("odd", 40))
        if doc[0] != -(2**63)
    ]
    docs_df = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "'old' AS removed", "'old' AS offset", "1 AS `odd.name`"
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    labelled_ids = [doc_id for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS if doc_id % 4]
    pq.write_table(
        pa.table(
            {"doc_id": labelled_ids, "quality": [int(n < 100) for n in labelled_ids]}
        ),
        path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAK]}), path / "benchmark.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    results = [read_table(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], folder), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    id_counts = [
        Counter(doc_id for (doc_id,) in count_values(result, "doc_id").elements())
        for result in results
    ]

    assert id_counts[0] - id_counts[1] == Counter(
        [*range(100, 160), 9001, 9002, 9003, None]
    )
    before, after = (
        count_values(result, "doc_id", "text", "n_chars", "removed")
        for result in results[1:3]
    )
    assert (
        id_counts[1] - id_counts[2] == Counter([205, 206, None])
        and (after - before).total() == 2
    )
    assert after - before > Counter([(201, prose(201, 50), len(prose(201, 50)), "old")])
    assert id_counts[2] - id_counts[3] == Counter([203, 9004])
    assert id_counts[3] - id_counts[4] == Counter([204])
    assert id_counts[5].keys() == id_counts[4].keys()


def test_empty_document_filter_does_not_evaluate_alignment_udf_twice(spark, folder):
    deduplicated_df = corpus_pipeline.cut_copied_lines(
        spark, read_table(spark, folder, "documents"), folder
    )
    assert physical_plan(deduplicated_df).count("ArrowEvalPython") == 1


def test_pipeline_packs_most_sample_documents(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert (
        packed_df.filter("piece = 0 AND length = 1")
        .join(packed_df.filter("piece = 1"), "doc_id", "left_anti")
        .isEmpty()
    )
    assert 130 < packed_df.filter("piece = 0").count() < 190


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert stage(spark, make_df(spark, [], SCHEMA), folder).collect() == []
