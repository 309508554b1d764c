"""Near-duplicate detection with SimHash fingerprints, matched through Golay-code fuzzy keys.

Fingerprints are deduplicated before matching, so the number of exact duplicates does not affect the matching cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from scorevigil.functions.sql import named_columns
from scorevigil.llm.components import connected_components
from scorevigil.llm.corpus import DOC_KEY, drop_documents, map_texts
from scorevigil.llm.golay import MAX_DISTANCE, fuzzy_keys
from scorevigil.llm.salting import salted_join
from scorevigil.storage import snapshot, store

HASH_SEED = 42
MAX_BUCKET = 16
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's signed 64-bit SimHash: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` words forms one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Fingerprint each row and find the earliest document in its connected component of near-duplicates.

    Returns ``doc_key``, ``doc_id``, ``fingerprint``, ``component_id`` (that document's id, which may be the row's
    own) and ``is_first``. Null and empty texts have fingerprint 0, which is matched like any other. A group in
    which no document has an id has a null ``component_id``.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    fingerprints = snapshot(
        map_texts(
            docs.selectExpr(DOC_KEY, "text"), fingerprint_fn, "fingerprint bigint"
        )
    )
    nodes = snapshot(
        fingerprints.groupBy("fingerprint").agg(
            *named_columns(first="min(doc_key)", copies="count(*)")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = nodes.join(components, "fingerprint", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = store(
        duplicates.withColumn("component", coalesce("component", "fingerprint")),
        "shared-fingerprints",
    )
    canonical_docs = store(
        duplicates.groupBy("component").agg(
            *named_columns(leader="min(first)", members="count(*)")
        ),
        "group-leaders",
    )
    canonical_lookup = salted_join(
        duplicates, canonical_docs, ["component"], "members"
    ).select("fingerprint", "leader", "copies")
    joined = salted_join(
        fingerprints,
        store(canonical_lookup, "led-fingerprints"),
        ["fingerprint"],
        "copies",
        "left",
    )
    return joined.withColumn("leader", coalesce("leader", "doc_key")).selectExpr(
        "doc_key",
        "doc_key.doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "leader = doc_key AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one row for the earliest document in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return drop_documents(docs, groups, "NOT is_first", once=True)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be distinct. They are self-joined on fuzzy key and verified by Hamming distance. Buckets
    larger than ``max_bucket_size`` are linked through midpoints instead, which is still exact and avoids an all-pairs
    join. Bucket sizes use map-side aggregation, so no task has to hold an oversized bucket.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    keys = fingerprints.select("fingerprint").mapInArrow(
        _explode_fuzzy_keys, "fingerprint bigint, key bigint"
    )
    sizes = store(
        keys.groupBy("key")
        .agg(*named_columns(members="count(*)"))
        .filter("members > 1"),
        "bucket-sizes",
    )
    buckets = store(salted_join(keys, sizes, ["key"], "members"), "fuzzy-buckets")
    small_buckets = buckets.filter(f"members <= {max_bucket_size}").select(
        "key", "fingerprint"
    )
    large_bucket_members = (
        buckets.filter(f"members > {max_bucket_size}").select("fingerprint").distinct()
    )
    pairs = (
        small_buckets.toDF("key", "a")
        .join(small_buckets.toDF("key", "b"), "key")
        .filter("a < b")
        .select("a", "b")
    )
    return pairs.union(_link_via_midpoints(large_bucket_members)).filter(
        f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}"
    )


def _link_via_midpoints(fingerprints: DataFrame) -> DataFrame:
    """Link the fingerprints within one bit of each midpoint (at most 65) to one hub, preferring the midpoint itself."""
    flip_masks = ", ".join(["0L", *(f"shiftleft(1L, {bit})" for bit in range(64))])
    exploded = fingerprints.selectExpr(
        "fingerprint", f"explode(array({flip_masks})) AS flip"
    )
    hub = "first(fingerprint) OVER (PARTITION BY fingerprint ^ flip ORDER BY flip <> 0, fingerprint)"
    return exploded.selectExpr(f"{hub} AS a", "fingerprint AS b")


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> dict:
    return {"fingerprint": [fingerprint(text, shingle_words) for text in texts]}


def _explode_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(fuzzy_keys(batch["fingerprint"].to_numpy())), ["fingerprint", "key"]
        )
