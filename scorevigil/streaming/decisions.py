"""Streaming jobs that consume only fraud decisions, giving early warnings before labels are available."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation

from scorevigil.config import Settings
from scorevigil.functions.scores import predict_label
from scorevigil.functions.sql import named_columns
from scorevigil.functions.times import bucket_start
from scorevigil.operators.decisions import APPLICATION_ID
from scorevigil.operators.documents import parse_model_scores
from scorevigil.operators.spreading import estimate_task_count
from scorevigil.sinks.stored_table import VersionedTable
from scorevigil.sources.tables import Source, open_tables
from scorevigil.storage import cached, snapshot
from scorevigil.streaming.base import StreamJob

# Target number of batch rows per task when merging with stored rows by key.
MERGE_ROWS_PER_TASK = 50_000


def with_score(decisions_df: DataFrame, settings: Settings) -> DataFrame:
    """Parse the documents into ``readable``, the monitored model's ``score`` (null for NaN) and its ``prediction``."""
    return parse_model_scores(decisions_df, settings).selectExpr(
        "* EXCEPT (score_5_old, score_5_new, score_5)",
        "nanvl(score_5, NULL) AS score",
        f"{predict_label('score_5', settings.threshold)} AS prediction",
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a narrow stream by ``id``, however late duplicates arrive. Requires ``update`` output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines them map-side.
    In a stream, ``current_timestamp()`` is the batch timestamp, so it shows whether an earlier batch saw the row.
    """
    timestamped_df = df.selectExpr("*", "current_timestamp() AS _batch")
    agg_exprs = {column: f"max({column})" for column in df.columns if column != "id"}
    aggregated_df = timestamped_df.groupBy("id").agg(
        *named_columns(**agg_exprs, _is_new="min(_batch) = max(_batch)")
    )
    return aggregated_df.filter("_is_new").drop("_is_new")


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each partition on a non-null ``key``, within the current and previous Arrow batch.

    Use this before a streaming ``dropDuplicates``, which has no map-side combine. Each task then emits a hot key
    only once, while retaining at most one batch of keys in memory.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_keys = None
        for batch in batches:
            keys, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(
                first_indices
                if previous_keys is None
                else first_indices[~np.isin(keys, previous_keys, assume_unique=True)]
            )
            previous_keys = keys

    return df.mapInArrow(deduplicate_batches, df.schema)


class DecisionIngest(StreamJob):
    """Ingests valid decisions into the typed ``accepted`` table and routes invalid ones to ``quarantine``."""

    _COLUMNS = f"decision_id bigint, {APPLICATION_ID} bigint, created_at timestamp_ntz, score double, prediction int"

    @cached_property
    def accepted(self) -> VersionedTable:
        """Decisions with an application ID, a timestamp and a parseable document, with or without a score."""
        return self.table("accepted", self._COLUMNS, compact_after=16)

    @cached_property
    def quarantine(self) -> VersionedTable:
        """Rejected decisions, with the first matching reject reason and the raw document."""
        schema = f"{self._COLUMNS}, reject_reason string, raw_document string"
        return self.table("quarantine", schema, compact_after=16)

    def prepare(self, decisions_df: DataFrame) -> DataFrame:
        reject_reason = f"""
            CASE WHEN {APPLICATION_ID} IS NULL THEN 'no_application'
                 WHEN created_at IS NULL THEN 'no_time'
                 WHEN NOT readable THEN 'bad_document'
            END"""
        parsed_df = with_score(
            decisions_df.selectExpr("*", "model_scores AS document"), self.settings
        ).selectExpr(
            "id AS decision_id",
            APPLICATION_ID,
            "created_at",
            "score",
            "prediction",
            f"{reject_reason} AS reject_reason",
            f"IF({reject_reason} IS NULL, NULL, document) AS raw_document",
        )
        # Unlike an aggregation, dropDuplicates stores only the ID, keeping rejected documents out of the state store.
        return deduplicate_locally(parsed_df, "decision_id").dropDuplicates(
            ["decision_id"]
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            self.accepted.commit(batch_df.filter("reject_reason IS NULL"), version)
            self.quarantine.commit(
                batch_df.filter("reject_reason IS NOT NULL"), version
            )

    def result(self) -> DataFrame:
        return self.accepted.read().unionByName(
            self.quarantine.read().drop("raw_document"), allowMissingColumns=True
        )


class LatestDecision(StreamJob):
    """Maintains the latest decision per application, by timestamp and then ID, even if it has no score."""

    @cached_property
    def latest(self) -> VersionedTable:
        """One row per application."""
        schema = f"{APPLICATION_ID} bigint, decision_id bigint, created_at timestamp_ntz, score double"
        return self.table("latest", schema, [APPLICATION_ID])

    def prepare(self, decisions_df: DataFrame) -> DataFrame:
        valid_df = decisions_df.filter(
            f"{APPLICATION_ID} IS NOT NULL AND created_at IS NOT NULL"
        )
        agg_exprs = named_columns(
            newest="max(struct(created_at, id AS decision_id, score))"
        )
        return (
            with_score(valid_df, self.settings)
            .groupBy(APPLICATION_ID)
            .agg(*agg_exprs)
            .select(APPLICATION_ID, "newest.*")
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.latest.commit(batch_df, version)

    def result(self) -> DataFrame:
        return self.latest.read()


@dataclass
class HourlyScores(StreamJob):
    """Maintains hourly metrics for scoring volume, missing scores and flagged decisions.

    Decisions loaded into the warehouse more than ``late_after_hours`` after they were created are
    counted only in ``late_decisions``.
    """

    late_after_hours: int = 24

    @cached_property
    def hours(self) -> VersionedTable:
        """One row per UTC hour in which decisions were made."""
        schema = (
            "hour_start timestamp_ntz, decision_count bigint, scored_decisions bigint, flagged_decisions bigint, "
            "score_sum double, late_decisions bigint"
        )
        return self.table("hours", schema, ["hour_start"])

    def prepare(self, decisions_df: DataFrame) -> DataFrame:
        parsed_df = with_score(
            decisions_df.filter("created_at IS NOT NULL"), self.settings
        )
        is_late = f"loaded_at > created_at + INTERVAL {self.late_after_hours} HOURS"
        time_columns = named_columns(
            hour_start=bucket_start("created_at", "hour"), late=is_late
        )
        return deduplicate_stream(
            parsed_df.select("id", "score", "prediction", *time_columns)
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        increments_df = batch_df.selectExpr(
            "hour_start",
            "IF(late, 0, 1) AS decision_count",
            "IF(late OR score IS NULL, 0, 1) AS scored_decisions",
            "IF(late OR score IS NULL, 0, prediction) AS flagged_decisions",
            "IF(late, NULL, score) AS score_sum",
            "IF(late, 1, 0) AS late_decisions",
        )
        self.hours.add(increments_df, version)

    def result(self) -> DataFrame:
        return self.hours.read().selectExpr(
            "* EXCEPT (score_sum, late_decisions)",
            "try_divide(score_sum, scored_decisions) AS avg_score",
            "late_decisions",
        )


@dataclass
class TrailingFlagRate(StreamJob):
    """Maintains each partner's flag rate and mean score over sliding windows of ``window_days`` ending at midnight.

    Partners are looked up from the applications in ``source``, which must exist before their decisions arrive.
    """

    source: Source
    window_days: int = 30

    @cached_property
    def windows(self) -> VersionedTable:
        """Totals per partner and window."""
        schema = "partner string, window_end date, decision_count bigint, flagged bigint, score_sum double"
        return self.table("windows", schema, ["partner", "window_end"])

    def prepare(self, decisions_df: DataFrame) -> DataFrame:
        valid_df = decisions_df.filter(
            f"{APPLICATION_ID} IS NOT NULL AND created_at IS NOT NULL"
        )
        scored_df = with_score(valid_df, self.settings).filter("score IS NOT NULL")
        deduped_df = deduplicate_stream(
            scored_df.selectExpr(
                "id", APPLICATION_ID, "DATE(created_at) AS day", "prediction", "score"
            )
        )
        return deduped_df.selectExpr(
            APPLICATION_ID,
            "day",
            "1 AS decision_count",
            "prediction AS flagged",
            "score AS score_sum",
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        agg_exprs = named_columns(
            **{name: f"sum({name})" for name in self.windows.values}
        )
        applications_df = open_tables(self.spark, self.source).read(
            "customer_applications", "id", "partner"
        )
        partners_df = applications_df.withColumnRenamed("id", APPLICATION_ID)
        # Pre-aggregate so a hot application joins as one row per day and few rows are exploded into overlapping windows.
        application_daily_df = batch_df.groupBy(APPLICATION_ID, "day").agg(*agg_exprs)
        partner_daily_df = (
            application_daily_df.join(partners_df, APPLICATION_ID)
            .groupBy("partner", "day")
            .agg(*agg_exprs)
        )
        window_end_expr = (
            f"explode(sequence(day + 1, day + {self.window_days})) AS window_end"
        )
        self.windows.add(partner_daily_df.selectExpr("*", window_end_expr), version)

    def result(self) -> DataFrame:
        return self.windows.read().selectExpr(
            "partner",
            "window_end",
            "decision_count",
            "flagged / decision_count AS flag_rate",
            "score_sum / decision_count AS avg_score",
        )


@dataclass
class RescoringBursts(StreamJob):
    """Detects bursts: sessions of at least ``min_decisions`` for one application, with gaps under ``gap_minutes``.

    Shorter sessions are also stored, because a late decision can extend a session or merge two.
    """

    gap_minutes: int = 5
    min_decisions: int = 3

    @cached_property
    def runs(self) -> VersionedTable:
        """One row per session (an unbroken run of an application's decisions)."""
        schema = f"{APPLICATION_ID} bigint, first_at timestamp_ntz, last_at timestamp_ntz, decision_count bigint"
        return self.table(
            "runs", schema, [APPLICATION_ID, "first_at"], partition_by=APPLICATION_ID
        )

    def prepare(self, decisions_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            decisions_df.select("id", APPLICATION_ID, "created_at").dropna()
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        # Decisions in the same gap-sized time slot always share a session. Pre-aggregating them bounds
        # the rows per application by the number of time slots rather than the number of decisions.
        slot_expr = (
            f"(60 * hour(created_at) + minute(created_at)) DIV {self.gap_minutes}"
        )
        slots_df = batch_df.groupBy(
            APPLICATION_ID, *named_columns(day="DATE(created_at)", slot=slot_expr)
        ).agg(
            *named_columns(
                first_at="min(created_at)",
                last_at="max(created_at)",
                decision_count="count(*)",
            )
        )
        observation = Observation()
        # Checkpoint, because Spark misses the cache when a plan uses these rows twice and would rerun the stateful operator.
        incoming_df = snapshot(
            slots_df.drop("day", "slot").observe(
                observation, *named_columns(slots="count(*)")
            )
        )
        slot_count = observation.get["slots"]
        stored_df = self.runs.read(
            before=version, matching=incoming_df.select(APPLICATION_ID)
        )
        merged_df = self._merge(
            stored_df,
            incoming_df,
            estimate_task_count(self.spark, slot_count, MERGE_ROWS_PER_TASK),
        )
        # Each slot inserts or updates roughly one session.
        self.runs.commit(
            merged_df, version, delete_where="absorbed", expected_rows=slot_count
        )

    def result(self) -> DataFrame:
        return self.runs.read().filter(f"decision_count >= {self.min_decisions}")

    def _merge(
        self, stored_df: DataFrame, incoming_df: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Return the sessions to upsert, plus the stored sessions merged into them, marked ``absorbed`` for deletion."""
        intervals_df = stored_df.selectExpr("*", "TRUE AS stored").unionByName(
            incoming_df.selectExpr("*", "FALSE AS stored")
        )
        window_prefix = f"PARTITION BY {APPLICATION_ID} ORDER BY first_at, stored ROWS BETWEEN UNBOUNDED PRECEDING AND"
        session_expiry = f"max(last_at) OVER ({window_prefix} 1 PRECEDING) + INTERVAL {self.gap_minutes} MINUTES"
        session_window = f"OVER (PARTITION BY {APPLICATION_ID}, run)"
        merged_df = (
            intervals_df.repartition(num_partitions, APPLICATION_ID)
            .selectExpr("*", f"coalesce(first_at >= {session_expiry}, TRUE) AS opens")
            .selectExpr(
                "*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS run"
            )
            .selectExpr(
                APPLICATION_ID,
                "first_at",
                f"max(last_at) {session_window} AS last_at",
                f"sum(decision_count) {session_window} AS decision_count",
                f"NOT bool_and(stored) {session_window} AS changed",
                "opens",
                f"stored AND first_at > min(first_at) {session_window} AS absorbed",
            )
        )
        return merged_df.filter("changed AND (opens OR absorbed)")
