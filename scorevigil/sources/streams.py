"""Read source tables as Structured Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorevigil.functions.sql import literal
from scorevigil.sources.schemas import SCHEMAS, declared_schema

# Per-type sentinel values that never occur in source data. Booleans have no sentinel, but no streaming job reads them.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "int": "-2147483629",
    "decimal(18,2)": "-9999999999999999.97BD",
    "string": "'column absent 7c1f0e5a-93d2-4b68-a4e1-5d20c6b8f317'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999983'",
}


def read_file_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using the table's declared schema.

    A micro-batch fails if a file is missing a column that the job uses. Spark would otherwise read it as nulls,
    so each column is given a sentinel default to detect that it is missing.
    """
    schema = StructType.fromDDL(declared_schema(table))
    column_exprs = []
    for field in schema:
        sentinel = _MISSING_COLUMN_SENTINELS.get(SCHEMAS[table][field.name], "NULL")
        field.metadata = {"EXISTS_DEFAULT": sentinel}
        error_message = literal(f"a file of {table} has no column {field.name}")
        column_exprs.append(
            f"IF({field.name} = {sentinel}, raise_error({error_message}), {field.name}) AS {field.name}"
        )
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files modified more than a week before the newest file it has seen.
    return (
        reader.option("maxFileAge", "36500d").parquet(folder).selectExpr(*column_exprs)
    )
