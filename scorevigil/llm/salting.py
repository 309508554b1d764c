"""Exact join helpers: count-based salting for skewed keys, and Bloom filtering to avoid shuffling unmatched rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from scorevigil.functions.sql import named_columns
from scorevigil.storage import store

SALT_BUCKETS = 4096
MIN_ROWS_PER_SALT = 1000
MAX_FILTER_WORDS = 1 << 21


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialised ``lookup`` table whose ``count`` column holds the row count per join key.

    A hot key, with more than 1 / ``SALT_BUCKETS`` of all counted rows, is salted into buckets of about that size, and
    its lookup rows are replicated for each salt. Fewer than ``SALT_BUCKETS`` keys can be hot, and only those are
    broadcast. The salt is a hash of the row's values, so it is deterministic across task retries. An inaccurate count
    can cause skew but never loses rows. ``how`` is "inner", "left" or "left_semi".
    """
    total_rows = lookup.selectExpr(f"coalesce(sum({count}), 0)").first()[0]
    rows_per_salt = max(total_rows // SALT_BUCKETS + 1, MIN_ROWS_PER_SALT)
    hot_keys = (
        lookup.filter(f"{count} > {rows_per_salt}")
        .groupBy(*keys)
        .agg(*named_columns(pieces=f"ceil(max({count}) / {rows_per_salt})"))
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(broadcast(hot_keys), list(keys), "left").selectExpr(
            "* EXCEPT (pieces)", f"{salt_expr} AS piece"
        )

    salted_rows = with_salt(
        rows,
        f"IF(pieces IS NULL, 0, pmod(xxhash64({', '.join(rows.columns)}), pieces))",
    )
    replicated_lookup = with_salt(
        lookup, "explode(sequence(0, coalesce(pieces, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [*keys, "piece"], how).drop("piece")


def auto_salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Count rows per join key, then run ``salted_join``. ``rows`` is read twice, so it should be materialised."""
    key_counts = rows.groupBy(*keys).agg(*named_columns(demand="count(*)"))
    lookup_with_counts = store(lookup.join(key_counts, list(keys)), "wanted-details")
    return salted_join(rows, lookup_with_counts, keys, "demand", how).drop("demand")


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``key`` against a materialised ``lookup``.

    Neither output is shuffled. The Bloom filter uses at most ``MAX_FILTER_WORDS`` 64-bit words. Exceeding its capacity
    adds false positives to the first output but never causes false negatives.
    """
    num_words = min(lookup.count() // 4 + 1, MAX_FILTER_WORDS)
    word_index = f"pmod(xxhash64({key}) >> 18, {num_words}) AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, INT((xxhash64({key}) >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = lookup.groupBy(expr(word_index)).agg(
        *named_columns(_marks=f"bit_or({bitmask})")
    )
    probed = rows.selectExpr("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    missing_bits = f"({bitmask}) & ~coalesce(_marks, 0)"
    return tuple(
        probed.filter(f"({missing_bits}) {op} 0").drop("_word", "_marks")
        for op in ("=", "<>")
    )
