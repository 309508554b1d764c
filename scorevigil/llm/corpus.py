"""Shared helpers for corpus operators: document keys, batched text processing, sampling and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorevigil.functions.sql import named_columns
from scorevigil.llm.salting import split_by_bloom_filter
from scorevigil.storage import store

# Identifies a document and defines the sort order from earliest to latest.
DOC_KEY = "named_struct('unnumbered', doc_id IS NULL, 'doc_id', BIGINT(doc_id), 'text_hash', xxhash64(text)) AS doc_key"
TEXT_BYTES = "BINARY(coalesce(STRING(text), ''))"
BLOCK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextBatchFn = Callable[[list[bytes]], Mapping[str, Sequence]]


def read_table(spark: SparkSession, base_path: str, table: str) -> DataFrame:
    """Read ``<base_path>/<table>.parquet`` from any file system that Spark supports."""
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{table}.parquet")


def map_texts(
    df: DataFrame,
    batch_fn: TextBatchFn,
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to blocks of UTF-8 texts, replacing ``text`` with the columns declared in ``schema_ddl``.

    ``batch_fn`` returns one value per text for each column. To emit any other number of rows, it must also return a
    ``row`` column with the index of each output row's input text. Null texts are passed as empty bytes.

    Spark's default 64 MB Arrow batches use hundreds of megabytes of off-heap memory per task. Unless already
    configured, the batch size is therefore set to ``BLOCK_BYTES`` for the rest of the session.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BLOCK_BYTES)
    added_schema = StructType.fromDDL(schema_ddl)
    output_schema = StructType([*df.drop("text").schema, *added_schema])
    fields = to_arrow_schema(added_schema)
    names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch, block_bytes):
                result, passthrough = (
                    batch_fn(block["text"].to_pylist()),
                    block.drop_columns("text").columns,
                )
                if "row" in result:
                    passthrough = [
                        column.take(pa.array(result["row"], pa.int64()))
                        for column in passthrough
                    ]
                yield pa.record_batch(
                    [
                        *passthrough,
                        *(pa.array(result[field.name], field.type) for field in fields),
                    ],
                    names,
                )

    return df.withColumn("text", expr(TEXT_BYTES)).mapInArrow(
        process_batches, output_schema
    )


def iter_text_blocks(
    batch: pa.RecordBatch, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into blocks of at most ``block_bytes`` of text, not counting their last row."""
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    block_starts = np.unique(
        (np.cumsum(sizes) - sizes) // block_bytes, return_index=True
    )[1]
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*block_starts.tolist(), len(batch)])
    )


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expensive expression in a generator so that predicate pushdown cannot cause a second evaluation."""
    return explode(array(column))


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``doc_key`` and nest the input row in an ``original`` struct to avoid column name collisions."""
    return docs.selectExpr(DOC_KEY, "struct(*) AS original")


def drop_documents(
    docs: DataFrame, results: DataFrame, drop_condition: str, once: bool = False
) -> DataFrame:
    """Drop documents whose ``results`` match ``drop_condition``. If ``once`` is set, also deduplicate by ``doc_key``.

    ``results`` must have a ``doc_key`` for every input row. Only texts of documents that may lose a row are shuffled.
    """
    grouped = (results if once else results.where(drop_condition)).groupBy("doc_key")
    flagged = grouped.agg(
        *named_columns(unwanted=f"bool_or({drop_condition})", copies="count(*)")
    )
    flagged = store(flagged.where("unwanted OR copies > 1"), "unwanted-documents")
    candidates, unaffected = split_by_bloom_filter(
        wrap_with_doc_key(docs), flagged, "doc_key"
    )
    candidates = candidates.dropDuplicates(["doc_key"]) if once else candidates
    return (
        candidates.join(flagged.where("unwanted"), "doc_key", "left_anti")
        .union(unaffected)
        .select("original.*")
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by a hash of their unique ``key``.

    Counts the rows first so that only slightly more than the required fraction needs to be sorted.
    """
    hash_expr = f"shiftrightunsigned(xxhash64('sample', {key}), 1)"
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(f"{hash_expr} <= {fraction * 2.0**63}D")
        .orderBy(expr(hash_expr))
        .limit(max_rows)
    )
