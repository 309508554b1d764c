"""Queries that run each operator with its production parameters on a full table from a directory of Parquet tables."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scorevigil.functions.sql import literal, named_columns
from scorevigil.llm.corpus import read_table
from scorevigil.llm.decontamination import benchmark_overlap
from scorevigil.llm.fill_in_middle import fill_in_middle, restore_text
from scorevigil.llm.licenses import scan_licenses
from scorevigil.llm.line_dedup import remove_aligned_blocks
from scorevigil.llm.neighbours import nearest_neighbours
from scorevigil.llm.packing import pack_pieces, tokenize_pieces
from scorevigil.llm.quality import score_quality
from scorevigil.llm.salting import salted_join
from scorevigil.llm.sharding import assign_shards
from scorevigil.llm.simhash import near_duplicate_groups
from scorevigil.llm.substring_dedup import remove_repeated_passages
from scorevigil.llm.suffix_dedup import remove_repeated_bytes
from scorevigil.llm.vector_codes import compress_vectors
from scorevigil.llm.warc import read_archives, restore_pages, write_archives
from scorevigil.storage import new_temp_path, store

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
PASSAGE_WORDS = 50
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
REPEAT_BYTES = 200

_REMOVED_LENGTH = (
    "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text, metadata and combined quality probabilities, with a ``keep`` flag."""
    scores = score_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return scores.selectExpr(
        "doc_id", "score", "score >= 0.5 AS keep", "text_score", "metadata_score"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a ``shard`` and ``slot`` across 40 shards of similar byte size, contiguous in ``doc_id``.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    sized = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        f"BIGINT(coalesce(octet_length(text), 0)) + {RECORD_OVERHEAD_BYTES} AS size",
        "crc32(BINARY(coalesce(text, ''))) AS text_crc32",
    )
    sharded = assign_shards(sized, NUM_SHARDS, "size", order_by=sized.columns)
    return sharded.selectExpr(
        *sized.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
        "byte_offset",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    overlap = benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license family match positions, all detected licenses and highest notice score."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.selectExpr(
        "*", "filter(notices, notice -> notice.base) AS names"
    ).selectExpr(
        "doc_id",
        "n_words",
        "BIGINT(size(names)) AS n_base",
        "array_min(names.start) AS first_word",
        "array_max(names.start) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(notices.score), 0) AS score",
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words, and return each document with its removed spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _select_removal_columns(
        remove_repeated_passages(
            docs, min_words=PASSAGE_WORDS, window_words=PASSAGE_WORDS
        )
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blocks of lines that align with an earlier block, and return each document with its removed spans."""
    return _select_removal_columns(
        remove_aligned_blocks(
            read_table(spark, folder, "documents").select("doc_id", "text")
        )
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(f"vec_id % {QUERY_STRIDE} = 0"), NUM_NEIGHBOURS
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document chunk to a 2048-token sequence and a position within it."""
    return packing_plan(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in shared storage, read them back and return each page's record metadata."""
    archive_dir = new_temp_path(spark, "archives")
    written_count = write_archives(read_table(spark, folder, "pages"), archive_dir)
    pages = store(
        restore_pages(read_archives(spark, archive_dir, payloads=False)),
        "archived-pages",
    )
    if (read_count := pages.count()) != written_count:
        raise RuntimeError(
            f"{written_count} records were written to {archive_dir}, but {read_count} were read back"
        )
    return pages.selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each embedding to eight 4-bit codes, with per-vector and per-label squared error and a codebook hash."""
    codes, codebooks = compress_vectors(
        read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    )
    # Wrap the label in a struct to make the join null-safe.
    codes = store(
        codes.selectExpr(
            "vec_id", "lower(hex(code)) AS code", "error", "struct(label) AS label"
        ),
        "codes",
    )
    labels = store(
        codes.groupBy("label").agg(
            *named_columns(label_error="sum(error)", members="count(*)")
        ),
        "label-errors",
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return salted_join(codes, labels, ["label"], "members").selectExpr(
        "vec_id",
        "code",
        "error",
        "label_error",
        f"{literal(digest)} AS codebooks_sha256",
    )


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by a duplicate 200-byte substring, and hash the remaining bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_bytes(docs, REPEAT_BYTES).selectExpr(
        "*", f"{_REMOVED_LENGTH} AS n_removed"
    )
    return deduplicated.selectExpr(
        "doc_id",
        "length(kept) + n_removed AS n_bytes",
        "n_removed",
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and splits, with hashes of the output and the restored text."""
    return fill_in_middle(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_tokens AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(output, 256) AS output_sha256",
        f"sha2({restore_text('output', 'form')}, 256) AS restored_sha256",
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack document chunks into 2048-token sequences, replacing each chunk's token ids with a checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = tokenize_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    checksummed = chunks.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def _select_removal_columns(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        f"{_REMOVED_LENGTH} AS removed_chars",
        "removed AS removed_spans",
    )
