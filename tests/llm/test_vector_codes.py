from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from scorevigil.llm.dual_tree import KDTree, assign
from scorevigil.llm.queries import embedding_codes
from scorevigil.llm.vector_codes import compress_vectors
from tests.llm.corpora import make_df, count_values

SCHEMA = "vec_id bigint, embedding array<float>, label int"
POINTS = st.lists(st.tuples(*[st.integers(-3, 3)] * 2), min_size=1, max_size=70).map(
    np.array
)


def reference_product_quantization(
    vectors: list[list[float]], subvector_dim: int, size: int = 16
) -> tuple[list[bytes], list[int], list]:
    """Compute codes, squared errors and eight codebooks using Python integers. Vectors must be sorted by ID."""
    int_vectors = [
        [math.floor(4096 * x) for x in vector] + [0] * (8 * subvector_dim - len(vector))
        for vector in vectors
    ]
    assignments, codebooks = [], []
    for subvectors in (
        [vector[offset : offset + subvector_dim] for vector in int_vectors]
        for offset in range(0, 8 * subvector_dim, subvector_dim)
    ):
        centroids = subvectors[:size]
        for is_last_pass in [False] * 6 + [True]:
            distances = (
                [
                    sum((a - b) ** 2 for a, b in zip(subvector, centroid))
                    for centroid in centroids
                ]
                for subvector in subvectors
            )
            nearest = [(row.index(min(row)), min(row)) for row in distances]
            for index in () if is_last_pass else {index for index, _ in nearest}:
                members = [
                    subvector
                    for subvector, (assigned_index, _) in zip(subvectors, nearest)
                    if assigned_index == index
                ]
                centroids[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        assignments.append(nearest)
        codebooks.append(centroids)
    indexes, distances = np.array(assignments).T
    return list(map(bytes, indexes.tolist())), distances.sum(axis=1).tolist(), codebooks


@given(POINTS, POINTS, st.integers(1, 9))
def test_dual_tree_assigns_nearest_centroid_and_breaks_ties_by_lowest_index(
    points, centroids, leaf_size
):
    tree = KDTree.build(points, leaf_size)
    assignment = assign(tree, KDTree.build(centroids, 1))
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert assignment.nearest.tolist() == nearest[tree.order].tolist()
    assert (
        assignment.counts.tolist()
        == np.bincount(nearest, minlength=len(centroids)).tolist()
    )
    assert assignment.sums.tolist() == [
        points[nearest == index].sum(axis=0).tolist() for index in range(len(centroids))
    ]


def test_dual_tree_prunes_most_distance_computations_for_clustered_points():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-4000, 4000, (16, 8))
    points = centroids[rng.integers(0, 16, 8192)] + rng.integers(-100, 100, (8192, 8))
    assert assign(
        KDTree.build(points, 16), KDTree.build(centroids, 1)
    ).measured < 0.1 * 16 * len(points)


def test_query_matches_reference_on_sample_data_with_null_labels(
    spark, data_dir, tmp_path
):
    rows = (
        pq.read_table(data_dir / "sf0.001" / "embeddings.parquet")
        .sort_by("vec_id")
        .to_pylist()
    )
    rows = [(row["vec_id"], row["embedding"], row["label"] or None) for row in rows]
    make_df(spark, reversed(rows), SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    codes, errors, codebooks = reference_product_quantization(
        [vector for _, vector, _ in rows], 8
    )
    components = (
        str(x) for codebook in codebooks for centroid in codebook for x in centroid
    )
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    error_by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        error_by_label[label] += error
    codes_df = embedding_codes(spark, str(tmp_path))
    assert count_values(
        codes_df, "vec_id", "code", "error", "label_error", "codebooks_sha256"
    ) == Counter(
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(rows, codes, errors)
    )


def test_encodes_edge_case_vectors_and_drops_invalid_rows(spark):
    valid_rows = [
        (-5, [-(2.0**-13)] * 11),
        (1, [0.5] * 11),
        (1, [0.5] * 11),
        (1, [0.75] * 3),
        (2, []),
        *(
            (vec_id, [(vec_id * dim % 7 - 3) / 4 for dim in range(11)])
            for vec_id in range(3, 30)
        ),
        (None, [-9.0] * 11),
    ]
    invalid_rows = [
        (-9, None),
        (-8, [1.0, None]),
        (-7, [math.nan]),
        (-6, [1.0] * 40 + [-math.inf]),
    ]
    vectors_df = make_df(
        spark, [(*row, None) for row in invalid_rows + valid_rows[::-1]], SCHEMA
    )
    vectors_df = vectors_df.selectExpr(
        "*", "'old' AS code", "'old' AS error", "1 AS vector", "2 AS trees"
    )
    codes_df, codebooks = compress_vectors(vectors_df, entries=4)
    codes, errors, expected_codebooks = reference_product_quantization(
        [vector for _, vector in valid_rows], 2, size=4
    )
    assert codes_df.columns == vectors_df.drop("embedding").columns
    assert count_values(codes_df, "vec_id", "code", "error") == Counter(
        zip([vec_id for vec_id, _ in valid_rows], codes, errors)
    )
    assert codebooks.entries.tolist() == expected_codebooks


def test_encoding_is_lossless_with_fewer_vectors_than_centroids(spark):
    codes_df, codebooks = compress_vectors(
        make_df(spark, [(7, [0.25] * 8, 0), (8, [-1.5] * 8, 0)], SCHEMA), rounds=1
    )
    decoded = {
        row.vec_id: (codebooks.decode(row.code).tolist(), row.error)
        for row in codes_df.collect()
    }
    assert decoded == {7: ([0.25] * 8, 0), 8: ([-1.5] * 8, 0)}


def test_all_null_vectors_return_no_rows(spark):
    codes_df, codebooks = compress_vectors(
        make_df(spark, [(1, None, 1)], SCHEMA), rounds=1
    )
    assert codes_df.collect() == [] and codebooks.entries.size == 0


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(PythonException, match="smaller scale"):
        compress_vectors(
            make_df(spark, [(1, [0.0] * 8, 1), (2, [1e30] * 8, 1)], SCHEMA), entries=1
        )
