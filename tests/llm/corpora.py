"""Document helpers for tests. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc_key original row digest digests evidence cut others rank score label fingerprint n_words".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: object, words: int) -> str:
    """Generate random words. The text is deterministic for a given seed and differs between seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(words)
    )


def make_edge_case_docs(text: str) -> list[Doc]:
    """Return null, empty, blank and very long texts, null and duplicate IDs and a duplicate row.

    Some of the documents contain ``text``.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n"),
        (None, None),
        (None, text),
        (9004, text),
        (9004, text),
        (9004, prose("same id", 30)),
        (-(2**63), "\x00 ÉCOLE İ 漢字 🙂\r\n"),
        (
            2**63 - 1,
            "\n".join(
                [
                    *(prose(("long", line), 100) for line in range(800)),
                    "x" * 100_000,
                    text,
                ]
            ),
        ),
    ]


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with internal ones."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: lit(name) for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(
        zip(*(column.to_pylist() for column in df.select(*columns).toArrow().columns))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
