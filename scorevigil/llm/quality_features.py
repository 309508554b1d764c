"""Feature extraction for the two co-training views of a document: text content and page metadata."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from scorevigil.functions.sql import quoted
from scorevigil.llm.corpus import DOC_KEY, map_texts, iter_text_blocks
from scorevigil.llm.words import Words, shingle_hashes

WORD_BUCKETS = 96
METADATA_BUCKETS = 96
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    *string.punctuation,
)
_CHAR_CLASS_MATRIX = np.array(
    [[chr(byte) in char_class for char_class in _CHAR_CLASSES] for byte in range(256)],
    np.float64,
)


def extract_features(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Return each row's ``doc_key``, ``n_words`` and both views packed into about 300 bytes (see ``unpack_views``)."""
    input_df = docs.selectExpr(
        DOC_KEY, f"{metadata_categories(docs, metadata_columns)} AS categories", "text"
    )
    return map_texts(
        input_df, _featurize_texts, "n_words bigint, content binary, layout binary"
    )


def extract_batch_features(
    texts: pa.Array, categories: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield the same features as ``extract_features`` within a task, block by block and without keys."""
    for block in iter_text_blocks(
        pa.record_batch({"text": texts, "categories": categories})
    ):
        yield pa.record_batch(
            {
                "categories": block["categories"],
                **_featurize_texts(block["text"].to_pylist()),
            }
        )


def metadata_categories(docs: DataFrame, metadata_columns: Sequence[str]) -> str:
    """Build a SQL expression that hashes metadata into buckets. Null is a category, and numbers are log-binned."""
    bucket_exprs = []
    for index, field in enumerate(docs.select(*map(quoted, metadata_columns)).schema):
        value_expr = quoted(field.name)
        if isinstance(field.dataType, NumericType):
            value_expr = f"rint(log2(1 + abs(DOUBLE({value_expr}))))"
        bucket_exprs.append(
            f"pmod(xxhash64({index}, {value_expr}), {METADATA_BUCKETS})"
        )
    return f"CAST(array({', '.join(bucket_exprs)}) AS ARRAY<INT>)"


def unpack_views(
    feature_batch: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrices for the text and metadata views. Each ends with an intercept column of ones."""
    empty_text_features = _featurize_texts([b""])
    content, layout = (
        np.frombuffer(b"".join(feature_batch[name].to_pylist()), np.float16).reshape(
            -1, len(empty_text_features[name][0]) // 2
        )
        for name in ("content", "layout")
    )
    categories = np.zeros((len(feature_batch), METADATA_BUCKETS))
    bucket_lists = feature_batch["categories"]
    categories[
        np.asarray(pc.list_parent_indices(bucket_lists)),
        np.asarray(pc.list_flatten(bucket_lists)),
    ] = 1
    intercept = np.ones((len(feature_batch), 1))
    return np.hstack([content, intercept]), np.hstack(
        [layout, categories / 8, intercept]
    )


def _featurize_texts(texts: list[bytes]) -> dict:
    words = Words.of(texts)
    content, layout = (
        matrix.astype(np.float16)
        for matrix in (_content_features(texts, words), _layout_features(texts))
    )
    return {
        "n_words": words.counts,
        "content": list(map(bytes, content)),
        "layout": list(map(bytes, layout)),
    }


def _content_features(texts: list[bytes], words: Words) -> np.ndarray:
    """Compute the compression ratio and the frequencies of character classes, word lengths, repeats and word hashes."""
    rows = words.rows()
    hashes = words.rough_hashes()
    lengths = words.lengths()
    inverse_word_counts = 1 / np.maximum(words.counts, 1)[:, None]

    def compute_frequencies(buckets: np.ndarray, num_buckets: int) -> np.ndarray:
        return (
            np.bincount(
                rows * num_buckets + buckets, minlength=len(texts) * num_buckets
            ).reshape(-1, num_buckets)
            * inverse_word_counts
        )

    def compute_duplicate_ratio(values: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(
            rows[: len(values)] << 40 | (values >> np.uint64(24)).view(np.int64)
        )
        return (
            np.bincount(
                sorted_keys[1:][np.diff(sorted_keys) == 0] >> 40, minlength=len(texts)
            )[:, None]
            * inverse_word_counts
        )

    # Salt word hashes with the row index so that shingles crossing a text boundary never count as duplicates.
    salted_hashes = hashes + rows.astype(np.uint64)
    byte_frequencies = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(len(text), 1)
        for text in texts
    ]
    codec = pa.Codec("zstd", 1)
    sizes, compressed_sizes = (
        np.array([(len(text), len(codec.compress(text))) for text in texts]).T + 1
    )
    compression_ratio = np.minimum(compressed_sizes / sizes, 1)
    return np.hstack(
        [
            np.column_stack(
                [
                    compression_ratio,
                    compression_ratio * np.log(sizes) / 8,
                    np.log(compression_ratio) / 2,
                ]
            ),
            np.sqrt(np.array(byte_frequencies) @ _CHAR_CLASS_MATRIX),
            compute_frequencies(np.minimum(lengths // 2, 7), 8),
            compute_frequencies(np.diff(salted_hashes, prepend=np.uint64(0)) == 0, 2)[
                :, 1:
            ],
            compute_duplicate_ratio(hashes),
            compute_duplicate_ratio(shingle_hashes(salted_hashes, 3)),
            compute_frequencies(
                (hashes % np.uint64(WORD_BUCKETS)).view(np.int64), WORD_BUCKETS
            ),
        ]
    )


def _layout_features(texts: list[bytes]) -> np.ndarray:
    """Compute content-independent features from each text's size and line count."""
    sizes, line_counts = (
        np.array([(len(text), text.count(b"\n")) for text in texts]).T + 1
    )
    log_size = np.log(sizes) / 8
    log_line_length = np.log(sizes / line_counts) / 8
    return np.column_stack([log_size, log_size**2, log_line_length, log_line_length**2])
