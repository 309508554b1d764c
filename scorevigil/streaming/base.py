"""Base class for streaming jobs, each with one output directory, one checkpoint and idempotent micro-batches."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scorevigil.config import DEFAULTS, Settings
from scorevigil.sinks.stored_table import VersionedTable
from scorevigil.storage import Folder

# State never expires, so keep it on disk in RocksDB. Session settings take precedence over these defaults.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Changelog checkpointing makes frequent small batches cheap, but every restart must replay the changelog, so only
# long-running jobs enable it. An availableNow job snapshots its state files instead, and the next run copies them.
POLLING_CONFIG = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}

_DEFINITION_FILE = "_definition.json"


@dataclass
class StreamJob(ABC):
    """A streaming query that maintains versioned tables under one ``folder`` on shared storage.

    Batch ``n`` reads the tables as they were before version ``n`` and writes version ``n``. On restart,
    Spark replays the unfinished batch with the same rows, and versions that were already committed
    are left unchanged. This gives exactly-once semantics for every table.

    Attributes:
        reads: the source tables whose streams ``start`` takes, in order.
    """

    reads: ClassVar[tuple[str, ...]] = ("fraud_decisions",)

    spark: SparkSession
    folder: str
    settings: Settings = field(default=DEFAULTS, kw_only=True)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the source streams into a streaming DataFrame of new or changed rows."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far. Safe to read from any session while the job runs."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job with trigger interval ``every`` (e.g. "1 minute"), or ``availableNow`` if omitted."""
        self._require_same_definition()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
        )
        defaults = ROCKSDB_STATE_CONFIG | (POLLING_CONFIG if every else {})
        unset_keys = [key for key in defaults if self.spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, defaults[key])
            return writer.start(
                outputMode="update", checkpointLocation=f"{self.folder}/checkpoint"
            )
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def table(
        self, name: str, schema: str, keys: Sequence[str] = (), **options
    ) -> VersionedTable:
        """Return a table in the job's directory. ``options`` are passed to ``VersionedTable``."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, **options
        )

    def _require_same_definition(self) -> None:
        """Refuse to resume with a changed configuration (e.g. threshold), which would mix incompatible results."""
        option_names = (
            option.name
            for option in fields(self)
            if option.name not in ("spark", "folder", "source")
        )
        config = {name: getattr(self, name) for name in option_names}
        config.update(
            job=type(self).__name__,
            settings=asdict(replace(self.settings, run_date=None)),
        )
        definition = json.dumps(config, indent=2, sort_keys=True, default=str)
        folder = Folder(self.spark, self.folder)
        if folder.has("checkpoint"):
            if (saved_definition := folder.read_text(_DEFINITION_FILE)) != definition:
                raise ValueError(
                    f"start in a new folder, because {self.folder} was built as {saved_definition}"
                )
        elif set(folder.names()) - {_DEFINITION_FILE}:
            # Batch IDs would restart at 0 and be mistaken for table versions that are already committed.
            raise ValueError(
                f"start in a new folder, because {self.folder} holds data but no checkpoint"
            )
        else:
            folder.write_text(_DEFINITION_FILE, definition)
