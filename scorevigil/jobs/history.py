"""History table of scored loans, used for point-in-time audits of monitoring state."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, Settings
from scorevigil.functions.sql import literal
from scorevigil.functions.times import bucket_start
from scorevigil.plans.history import loan_history
from scorevigil.sinks.publication import Publication
from scorevigil.sources.tables import Source
from scorevigil.storage import new_temp_path

HISTORY_TABLE = "loan_history"


def record_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each loan's validity intervals, replacing any previous history, and return the published rows.

    The table is partitioned by the month of ``valid_to`` and sorted by ``valid_from``. Point-in-time queries can then
    prune partitions for earlier months and use column statistics to skip intervals that start later.
    """
    publication = Publication(spark, output or new_temp_path(spark, "loan-history"))
    end_month = f"coalesce({bucket_start('valid_to', 'month')}, {literal(date.max)}) AS end_month"
    intervals = loan_history(spark, source, settings).selectExpr("*", end_month)
    sorted_intervals = intervals.hint("rebalance", "end_month").sortWithinPartitions(
        "end_month", "valid_from"
    )
    version = publication.publish(
        {HISTORY_TABLE: sorted_intervals}, asdict(settings), partition_by=["end_month"]
    )
    return publication.read(version)[HISTORY_TABLE].drop("end_month")


def states_at(spark: SparkSession, history: str, moment: datetime) -> DataFrame:
    """Return each loan's score, verdict and label as of ``moment``, reading only the table at the ``history`` path.

    Loans that were not scored at that time are omitted. ``valid_from`` is when the state took effect.
    """
    intervals = (
        Publication(spark, history)
        .read()[HISTORY_TABLE]
        .filter(f"end_month >= {literal(moment.date().replace(day=1))}")
    )
    active = intervals.filter(
        f"valid_from <= {literal(moment)} AND (valid_to > {literal(moment)} OR valid_to IS NULL)"
    )
    return active.drop("valid_to", "end_month")
