from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from scorevigil.llm.components import connected_components
from scorevigil.llm.golay import fuzzy_keys, nearby_indices
from scorevigil.llm.queries import simhash_components
from scorevigil.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    ascii_lower,
    make_df,
    make_edge_case_docs,
    prose,
    count_values,
)

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@given(st.text("abAÉé. \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=60))
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) & ALL_BITS == reference_simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"a " * 140_000 + b"b c") == fingerprint(b"a a a")


def test_nearby_indices_cover_all_single_bit_neighbours():
    words = np.random.default_rng(0).integers(0, 2**23, 3000)
    neighbours = np.column_stack(
        [nearby_indices(words ^ mask)[:, 0] for mask in [0, *(1 << np.arange(23))]]
    )
    assert list(map(set, nearby_indices(words))) == list(map(set, neighbours))
    assert {len(set(indices)) for indices in neighbours} == {1, 6}


@given(st.integers(-(2**63), 2**63 - 1))
def test_fingerprints_within_hamming_distance_two_share_a_key(value):
    neighbours = np.array(
        [
            to_signed_int64(value ^ (1 << a | 1 << b))
            for a in range(64)
            for b in range(a + 1)
        ]
    )
    fingerprints, keys = fuzzy_keys(neighbours)
    assert set(fingerprints[np.isin(keys, fuzzy_keys(np.array([value]))[1])]) == set(
        neighbours
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 1), (2, 4), (2, 10_000), (1, 2)]
)
def test_edge_connectivity_matches_brute_force_for_any_bucket_limit(
    spark, max_distance, max_bucket
):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(3)]
    masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5)))
        for _ in range(500)
    )
    fingerprints = list({to_signed_int64(rng.choice(centres) ^ mask) for mask in masks})
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]
    edges = count_values(
        find_near_duplicate_edges(
            make_df(spark, zip(fingerprints), "fingerprint bigint"),
            max_distance,
            max_bucket,
        ),
        "a",
        "b",
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_connected_components_on_long_chain_star_and_pairs(spark):
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (-1, -2),
        (-2, -1),
        (-3, -4),
    ]
    component_ids = dict(
        list(
            count_values(
                connected_components(make_df(spark, edges, "a bigint, b bigint")),
                "node",
                "component",
            )
        )
    )
    assert len(component_ids) == 504 and len(set(component_ids.values())) == 4
    assert all(component_ids[a] == component_ids[b] for a, b in edges)


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    actual = count_values(
        simhash_components(spark, str(data_dir / "sf0.001")),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == Counter(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert len(set(component_ids.values())) < len(component_ids)


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    text = prose("near", 3000)
    docs = [
        *make_edge_case_docs(text),
        (9500, text.upper() + " more"),
        (None, prose("no id", 20)),
    ]
    assert (
        reference_simhash(text) ^ reference_simhash(text + " more")
    ).bit_count() <= 2
    deduped_df = drop_near_duplicates(make_df(spark, docs))
    assert deduped_df.columns == make_df(spark, []).columns
    assert count_values(deduped_df, "doc_id", "text") == Counter(
        [docs[0], *docs[6:10], docs[-1]]
    )


def test_null_id_rows_are_grouped_but_ignored_when_choosing_component_id(spark):
    docs = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "d e f")]
    groups = count_values(
        near_duplicate_groups(make_df(spark, docs)),
        "doc_id",
        "component_id",
        "is_first",
    )
    assert groups == Counter(
        [(None, 4, False), (4, 4, True), (4, 4, True), (None, None, True)]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_df(spark, [])).count() == 0
