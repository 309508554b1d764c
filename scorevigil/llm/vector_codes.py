"""Product quantisation (Jegou, Douze and Schmid, 2011): encode a vector as one codebook index per subvector.

Codebooks are trained on all vectors with Lloyd's algorithm (k-means). The vectors are split into blocks, and one k-d
tree per block and subspace is built and materialised once. Each iteration runs a dual-tree traversal against the
centroid trees and emits partial sums per centroid from each task, so vectors are never shuffled. All arithmetic uses
integers, which makes the result independent of partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StructType

from scorevigil.functions.sql import named_columns, quoted
from scorevigil.llm.dual_tree import KDTree, assign, squared_lengths
from scorevigil.storage import store

BLOCK_COMPONENTS = 1 << 19
LEAF_POINTS = 16

_TREES_TYPE = pa.list_(
    pa.struct([(field.name, pa.list_(pa.int64())) for field in fields(KDTree)])
)


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point centroids. ``entries`` is indexed by (subspace, centroid, dimension), in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector for ``code``, including any trailing zero padding."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale


def compress_vectors(
    df: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, Codebooks]:
    """Split vectors into ``parts`` equal-length subvectors, train one codebook per subspace, and encode every vector.

    Each component ``x`` is quantised to ``floor(scale * x)``. Codebooks are initialised from the ``entries`` vectors
    with the smallest keys, or from all vectors if there are fewer. Null keys sort last, and ties are broken by vector.
    Each iteration assigns every subvector to its nearest centroid (the lowest index on ties) and updates the centroid
    of each non-empty cluster to the floor of the cluster mean.

    Rows whose vector is null or contains a null or non-finite component are dropped; duplicate rows all count. Shorter
    vectors are zero-padded to the maximum length, rounded up to a multiple of ``parts``. The job fails if a component
    is large enough that squared distances could overflow 64 bits.

    Returns the encoded DataFrame and the codebooks. ``code`` (one byte per subvector) and ``error`` (the squared
    reconstruction error) replace the vector column and any existing columns with those names. Empty input returns an
    empty DataFrame and empty codebooks.
    """
    if not (1 <= entries <= 256 and min(parts, scale) >= 1 and rounds >= 0):
        raise ValueError(
            "entries must lie between 1 and 256, parts and scale be positive, and rounds not negative"
        )
    wrapped_df = df.selectExpr(
        f"CAST({quoted(vector_col)} AS ARRAY<DOUBLE>) AS vector",
        "struct(*) AS original",
    )
    # The placeholders keep the struct non-empty and fix the positions of the two new columns.
    passthrough_struct = (
        col("original")
        .withField("code", lit(0))
        .withField("error", lit(0))
        .dropFields(quoted(vector_col))
    )
    valid_df = wrapped_df.where(
        "forall(vector, x -> abs(x) < DOUBLE('Infinity'))"
    ).withColumn("original", passthrough_struct)
    max_length = valid_df.selectExpr("greatest(max(size(vector)), 1)").first()[0]
    quantise = partial(_quantise, scale, parts, -(-max_length // parts))

    seeds_df = valid_df.orderBy(
        expr(f"original.{quoted(key_col)}").asc_nulls_last(), "vector"
    ).limit(entries)
    codebooks = Codebooks(
        quantise(seeds_df.select("vector").toArrow()["vector"].combine_chunks()), scale
    )
    original_field = valid_df.schema["original"]
    block_schema = (
        StructType()
        .add("originals", ArrayType(original_field.dataType))
        .add("trees", from_arrow_type(_TREES_TYPE))
    )
    blocks_df = store(
        valid_df.mapInArrow(partial(_build_trees, quantise), block_schema), "part-trees"
    )
    for _ in range(rounds):
        codebooks = _update_codebooks(blocks_df, codebooks)

    encoded_schema = (
        StructType([original_field]).add("code", "binary").add("error", "long")
    )
    encoded_df = blocks_df.mapInArrow(
        partial(_encode, codebooks.entries), encoded_schema
    )
    updated_struct = (
        col("original").withField("code", col("code")).withField("error", col("error"))
    )
    return (
        encoded_df.select(updated_struct.alias("changed")).select("changed.*"),
        codebooks,
    )


def _update_codebooks(blocks_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. Only a count and a sum per centroid are collected to the driver."""
    partial_totals_df = blocks_df.select("trees").mapInArrow(
        partial(_compute_partition_totals, codebooks.entries), "totals array<bigint>"
    )
    exploded_df = partial_totals_df.selectExpr("posexplode(totals) AS (cell, value)")
    totals_table = (
        exploded_df.groupBy("cell")
        .agg(*named_columns(value="sum(CAST(value AS DECIMAL(28, 0)))"))
        .toArrow()
        .sort_by("cell")
    )
    parts, num_centroids, length = codebooks.entries.shape
    totals = np.array(
        [int(value) for value in totals_table["value"].to_pylist()], object
    ).reshape(parts, num_centroids, 1 + length)
    counts, sums = totals[..., :1], totals[..., 1:]
    centroids = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=centroids.astype(np.int64))


def _quantise(scale: int, parts: int, length: int, vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a zero-padded fixed-point array indexed by (subspace, vector, dimension)."""
    components = np.floor(vectors.flatten().to_numpy() * scale)
    limit = 2**30 / (parts * length) ** 0.5
    if np.abs(components).max(initial=0) > limit:
        raise OverflowError(
            f"components beyond {limit / scale:.0f} need a smaller scale than {scale}"
        )
    matrix = np.zeros((len(vectors), parts * length), np.int64)
    matrix[np.arange(parts * length) < vectors.value_lengths().to_numpy()[:, None]] = (
        components
    )
    return matrix.reshape(-1, parts, length).transpose(1, 0, 2)


def _build_trees(
    quantise: partial, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its passthrough columns and a serialised k-d tree for each subspace."""
    for batch in batches:
        points = quantise(batch["vector"])
        block_size = max(BLOCK_COMPONENTS // (points.shape[0] * points.shape[2]), 1)
        for start in range(0, len(batch), block_size):
            trees = (
                KDTree.build(subvectors[start : start + block_size], LEAF_POINTS)
                for subvectors in points
            )
            serialised_trees = [
                {name: values.ravel() for name, values in vars(tree).items()}
                for tree in trees
            ]
            originals = batch["original"][start : start + block_size]
            columns = [
                pa.ListArray.from_arrays([0, len(originals)], originals),
                pa.array([serialised_trees], _TREES_TYPE),
            ]
            yield pa.record_batch(columns, ["originals", "trees"])


def _deserialize_trees(serialised_trees: pa.ListScalar) -> Iterator[KDTree]:
    for tree in serialised_trees.values:
        arrays = {name: values.values.to_numpy() for name, values in tree.items()}
        order = arrays.pop("order")
        length = len(arrays["points"]) // len(order)
        yield KDTree(
            order=order,
            **{name: values.reshape(-1, length) for name, values in arrays.items()},
        )


def _compute_partition_totals(
    entries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        centroid_trees = [KDTree.build(codebook, 1) for codebook in entries]
        totals = sum(
            np.stack(
                [
                    np.column_stack([assignment.counts, assignment.sums])
                    for assignment in map(
                        assign, _deserialize_trees(block), centroid_trees
                    )
                ]
            )
            for block in batch["trees"]
        )
        yield pa.record_batch({"totals": [totals.ravel()]})


def _encode(
    entries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        centroid_trees = [KDTree.build(codebook, 1) for codebook in entries]
        for originals, block in zip(batch["originals"], batch["trees"]):
            codes = np.empty((len(originals), len(entries)), np.uint8)
            errors = np.zeros(len(originals), np.int64)
            for subspace, tree in enumerate(_deserialize_trees(block)):
                nearest = assign(tree, centroid_trees[subspace]).nearest
                codes[tree.order, subspace] = nearest
                errors[tree.order] += squared_lengths(
                    tree.points - entries[subspace][nearest]
                )
            yield pa.record_batch(
                {
                    "original": originals.values,
                    "code": list(map(bytes, codes)),
                    "error": errors,
                }
            )
