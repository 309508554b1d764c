"""Parquet folders hash-partitioned by key, so that selective lookups read only a few files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorevigil.storage import Folder, cached

BUCKET_ROWS = 1 << 17
MAX_BUCKETS = 1 << 16

_BUCKET_PREFIX = "bucket="


def write_bucketed(
    rows: DataFrame, path: str, key: str, expected_rows: int | None = None
) -> None:
    """Write rows to a new folder in hash buckets of up to about ``BUCKET_ROWS`` rows each, sorted by key.

    The bucket count ``n`` is a power of two and bucket IDs start at ``n``, so the count can be derived from any ID.
    A skewed bucket is written by multiple tasks. A single bucket is written directly to the folder.
    Unless ``expected_rows`` gives an estimate, the rows are cached and counted first.
    """
    if expected_rows is None:
        with cached(rows):
            write_bucketed(rows, path, key, rows.count())
        return
    num_buckets = min(1 << (expected_rows // BUCKET_ROWS).bit_length(), MAX_BUCKETS)
    if num_buckets == 1:
        # Coalescing an uncached DataFrame would also run its upstream computation in a single task.
        single_partition_df = (
            rows.coalesce(1) if rows.is_cached else rows.repartition(1)
        )
        single_partition_df.sortWithinPartitions(key).write.parquet(path)
        return
    bucketed_df = rows.selectExpr(
        "*", f"{num_buckets} + pmod(xxhash64({key}), {num_buckets}) AS bucket"
    )
    sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", key
    )
    sorted_df.write.parquet(path, partitionBy="bucket")


def get_bucket_paths(keys_df: DataFrame, folders: Sequence[str]) -> list[str]:
    """Return the bucket paths in ``folders`` that may contain the given keys, without listing files in other buckets.

    ``keys_df`` must have a single column of the same type as the written key. At most ``MAX_BUCKETS`` hashes are
    collected to the driver, regardless of the number of keys.
    """
    paths, bucket_ids_by_path = [], {}
    for folder in (Folder(keys_df.sparkSession, path) for path in folders):
        bucket_names = [
            name for name in folder.names() if name.startswith(_BUCKET_PREFIX)
        ]
        bucket_ids_by_path.update(
            {
                folder / name: int(name.removeprefix(_BUCKET_PREFIX))
                for name in bucket_names
            }
        )
        if not bucket_names:
            paths.append(folder.path)
    if not bucket_ids_by_path:
        return paths
    hashes = (
        keys_df.dropna()
        .selectExpr(f"collect_set(pmod(xxhash64(*), {MAX_BUCKETS}))")
        .first()[0]
    )
    bucket_counts = {
        1 << (bucket_id.bit_length() - 1) for bucket_id in bucket_ids_by_path.values()
    }
    matching_ids = {
        count + key_hash % count for count in bucket_counts for key_hash in hashes
    }
    return paths + [
        path
        for path, bucket_id in bucket_ids_by_path.items()
        if bucket_id in matching_ids
    ]
