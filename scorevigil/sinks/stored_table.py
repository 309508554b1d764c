"""A versioned Parquet table that applies each batch of inserts, updates and deletes exactly once."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorevigil.functions.sql import named_columns
from scorevigil.operators.joins import null_safe_join
from scorevigil.operators.sampling import top_n_per_group
from scorevigil.sinks.key_buckets import get_bucket_paths, write_bucketed
from scorevigil.storage import Folder

_VERSION_FOLDER = re.compile(r"(\d+)-(changes|whole|since(\d+))(?:-retry\w+)?")
_COMMIT_MARKER = "_committed"

log = logging.getLogger(__name__)


class VersionedTable:
    """A merge-on-read table stored as numbered versions in one folder, each a delta or a full snapshot.

    A delta contains only the changed rows, regardless of table size. A version becomes visible once
    its commit marker exists, so a partial write is ignored and can safely be retried. Each retry uses
    a new folder, isolating it from zombie tasks of the failed attempt. Concurrent writers are not
    supported. Files are never deleted; versions before the latest ``whole`` snapshot are needed only
    for time travel and can be left to the storage retention policy.

    Args:
        schema: the table schema as a DDL string.
        keys: the primary key columns. A table without keys is append-only.
        compact_after: write a full snapshot after this many deltas. Append-only tables use tiered compaction
            instead, merging this many versions into one folder, then this many of those folders, and so on.
            This keeps both read and write amplification low as the history grows.
        partition_by: the lookup column, which must be one of the keys if there are any. Each version is
            hash-partitioned on it, with more buckets for larger versions, so lookups read only matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        compact_after: int = 64,
        partition_by: str | None = None,
    ):
        if keys and partition_by not in (None, *keys):
            raise ValueError(
                "partition_by must be a key, so that all versions of a row are found together"
            )
        if compact_after < 2:
            raise ValueError("compact_after must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self._compact_after = compact_after
        self._partition_by = partition_by
        self.keys = list(keys)
        self.values = [column for column in self._types if column not in keys]

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if nothing has been committed."""
        folders = self._folders()
        return _parse_version_range(folders[0]).stop if folders else 0

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just ``before`` the given version.

        ``matching`` contains a subset of the key columns and limits the read to rows matching its non-null values.
        """
        folders = self._folders(before)
        if matching is not None:
            return self._newest(
                self._load(folders, matching).join(
                    matching, matching.columns, "left_semi"
                )
            )
        if not self.keys or len(folders) < 2:
            return self._live(self._load(folders))
        # The base (oldest) folder usually holds most rows. The anti join avoids shuffling it while deltas are small.
        # That scans the deltas twice, so once they are larger than the base it is treated as another delta.
        sizes = [self._folder.size(folder) for folder in folders]
        split_index = -1 if sizes[-1] >= sum(sizes[:-1]) else len(folders)
        changes_df = self._load(folders[:split_index])
        base_df = self._load(folders[split_index:])
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return self._live(unchanged_df).union(self._newest(changes_df))

    def candidates(self, lookup_df: DataFrame) -> DataFrame:
        """Return join candidates from an append-only table, pruning buckets by ``lookup_df``'s partition column."""
        return self._live(self._load(self._folders(), lookup_df))

    def written_in(self, version: int) -> DataFrame:
        """Return the rows that ``commit`` upserted in the given version."""
        return self._live(
            self._load(self._committed(self._attempts(f"{version}-changes")))
        )

    def commit(
        self,
        df: DataFrame,
        version: int,
        delete_where: str = "FALSE",
        expected_rows: int | None = None,
    ) -> None:
        """Upsert rows, or delete those matching ``delete_where``. ``df`` must have at most one row per key.

        An ``expected_rows`` estimate lets a partitioned table skip the row count. It only affects bucket sizing.
        """
        self._write(df, version, "changes", delete_where, expected_rows)
        if not self.keys:
            self._merge_latest(version)
        elif len(self._folders(version + 1)) > self._compact_after:
            self.replace(self.read(before=version + 1), version)

    def replace(
        self, df: DataFrame, version: int, expected_rows: int | None = None
    ) -> None:
        """Replace the table contents with ``df``. See ``commit`` for ``expected_rows``."""
        self._write(df, version, "whole", "FALSE", expected_rows)

    def reconcile(
        self, existing_df: DataFrame, desired_df: DataFrame, version: int
    ) -> None:
        """Commit the inserts, updates and deletes that turn the rows in ``existing_df`` into ``desired_df``."""
        changes_df = diff_rows(existing_df, desired_df, self.keys, self.values).filter(
            "outcome != 'unchanged'"
        )
        self.commit(changes_df, version, delete_where="outcome = 'deleted'")

    def add(self, increments_df: DataFrame, version: int) -> None:
        """Add increments to the running totals. Rewrites the full table, so it is intended for small tables."""
        combined_df = increments_df.selectExpr(*self._types).union(
            self.read(before=version)
        )
        self.replace(
            combined_df.groupBy(*self.keys).agg(
                *named_columns(**{name: f"sum({name})" for name in self.values})
            ),
            version,
        )

    def _merge_latest(self, version: int) -> None:
        """Compact the last N versions, where N is the largest power of ``compact_after`` dividing ``version + 1``."""
        num_versions = 1
        while (version + 1) % (num_versions * self._compact_after) == 0:
            num_versions *= self._compact_after
        start_version = version + 1 - num_versions
        folders = (
            [
                name
                for name in self._folders(version + 1)
                if _parse_version_range(name).stop > start_version
            ]
            if num_versions > 1
            else []
        )
        if len(folders) > 1:
            start_version = min(start_version, _parse_version_range(folders[-1]).start)
            self._write(
                self._live(self._load(folders)),
                version,
                f"since{start_version}",
                "FALSE",
            )

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        delete_where: str,
        expected_rows: int | None = None,
    ) -> None:
        attempts = self._attempts(f"{version}-{kind}")
        if self._committed(attempts):
            # A replayed micro-batch must still be evaluated so that the stream updates its state.
            df.write.save(format="noop", mode="append")
            return
        folder = f"{version}-{kind}" + (
            f"-retry{uuid.uuid4().hex[:12]}" if attempts else ""
        )
        cast_exprs = (
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self._types.items()
        )
        versioned_df = df.selectExpr(
            *cast_exprs, f"{version}L AS _version", f"{delete_where} AS _deleted"
        )
        if self._partition_by:
            write_bucketed(
                versioned_df, self._folder / folder, self._partition_by, expected_rows
            )
        else:
            versioned_df.write.parquet(self._folder / folder)
        self._folder.write_text(f"{folder}/{_COMMIT_MARKER}")
        log.info("committed %s", self._folder / folder)

    def _attempts(self, folder: str) -> list[str]:
        """List the folders of all write attempts for a folder name, committed or not."""
        return [
            name for name in self._folder.names() if name.split("-retry")[0] == folder
        ]

    def _committed(self, folders: Sequence[str]) -> list[str]:
        return [
            name for name in folders if self._folder.has(f"{name}/{_COMMIT_MARKER}")
        ]

    def _folders(self, before: int | None = None) -> list[str]:
        """Return the minimal set of committed folders needed to reconstruct the table, newest first."""
        version_ranges = {
            name: _parse_version_range(name)
            for name in self._folder.names()
            if _VERSION_FOLDER.fullmatch(name)
        }
        folders = []
        for name in sorted(
            version_ranges,
            key=lambda name: (
                version_ranges[name].stop,
                len(version_ranges[name]),
                name,
            ),
            reverse=True,
        ):
            if (
                before is None or version_ranges[name].stop <= before
            ) and self._committed([name]):
                folders.append(name)
                before = version_ranges[name].start
        return folders

    def _newest(self, df: DataFrame) -> DataFrame:
        return self._live(top_n_per_group(df, self.keys, "_version DESC", 1, "_age"))

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").selectExpr(*self._types)

    def _load(
        self, folders: Sequence[str], lookup_df: DataFrame | None = None
    ) -> DataFrame:
        paths = [self._folder / folder for folder in folders]
        if lookup_df is not None and (key := self._partition_by) in lookup_df.columns:
            paths = get_bucket_paths(
                lookup_df.selectExpr(f"CAST({key} AS {self._types[key]})"), paths
            )
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in self._types.items()
            )
            return self._spark.sql(
                f"SELECT {', '.join(null_exprs)}, 0L AS _version, FALSE AS _deleted WHERE FALSE"
            )
        reader = self._spark.read.schema(
            f"{self._schema}, _version bigint, _deleted boolean"
        )
        return reader.parquet(*paths, recursiveFileLookup=True)


def _parse_version_range(folder: str) -> range:
    """Parse a folder name into the range of versions it covers."""
    end_version, kind, start_version = _VERSION_FOLDER.fullmatch(folder).groups()
    return range(
        0 if kind == "whole" else int(start_version or end_version),
        int(end_version) + 1,
    )


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Full outer join two DataFrames on ``keys`` and return the columns of ``new_df`` with an ``outcome``.

    The outcome is "inserted", "deleted", "updated" (any of ``compare_columns`` differs) or "unchanged".
    """
    struct_expr = f"struct({', '.join(compare_columns)})"
    outcome_expr = """
        CASE WHEN _old IS NULL THEN 'inserted'
             WHEN _new IS NULL THEN 'deleted'
             WHEN _old <=> _new THEN 'unchanged'
             ELSE 'updated'
        END"""
    joined_df = new_df.selectExpr("*", f"{struct_expr} AS _new").join(
        old_df.selectExpr(*keys, f"{struct_expr} AS _old"), list(keys), "full"
    )
    return joined_df.selectExpr("* EXCEPT (_old, _new)", f"{outcome_expr} AS outcome")
