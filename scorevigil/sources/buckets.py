"""Catalog source tables bucketed by application to avoid shuffling decisions during scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorevigil.sources.tables import SourcePartition, Tables, conform_to_schema

# The join key of each table that is joined by application.
APPLICATION_KEYS = {
    "customer_applications": "id",
    "loans": "customer_application_id",
    "fraud_decisions": "customer_application_id",
    "identity_risk": "customer_application_id",
}
BUCKETED, CROWDED = "bucketed", "crowded"


class BucketedTables(Tables):
    """Tables written to a namespace by ``jobs.warehouse.bucket_sources``, usable as the source for any report.

    Each bucket is read by a single task, so skewed keys must be stored separately. Rows with a skewed or null
    application key are in ``<table>_crowded``, and the rest are in ``<table>_bucketed``.
    """

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark, self._whole)
        self.namespace = namespace

    def by_application(
        self, dataframes: Mapping[str, DataFrame]
    ) -> list[SourcePartition]:
        columns_by_table = {
            table: df.columns
            for table, df in dataframes.items()
            if table in APPLICATION_KEYS
        }
        return [
            SourcePartition(
                {
                    table: self._part(table, columns, suffix)
                    for table, columns in columns_by_table.items()
                },
                suffix == BUCKETED,
            )
            for suffix in (BUCKETED, CROWDED)
        ]

    def _whole(self, table: str, columns: Sequence[str]) -> DataFrame:
        if table in APPLICATION_KEYS:
            return self._part(table, columns, BUCKETED).union(
                self._part(table, columns, CROWDED)
            )
        return conform_to_schema(
            self.spark.table(f"{self.namespace}.{table}"), table, columns
        )

    def _part(self, table: str, columns: Sequence[str], suffix: str) -> DataFrame:
        return conform_to_schema(
            self.spark.table(f"{self.namespace}.{table}_{suffix}"), table, columns
        )
