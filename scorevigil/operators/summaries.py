"""Evaluate user-defined Python metrics over groups of any size using mergeable summaries (partial aggregates)."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorevigil.functions.sql import quoted
from scorevigil.sources.tables import require_columns

# Tasks flush at MAX_OPEN_GROUPS buffered summaries. The first merge stage splits each group over NUM_SALT_BUCKETS.
MAX_OPEN_GROUPS = 10_000
NUM_SALT_BUCKETS = 32

Summary = TypeVar("Summary")


@dataclass(frozen=True)
class PythonEvaluator(Generic[Summary]):
    """A custom aggregation defined by three Spark-independent functions. A summary can be any picklable value.

    Attributes:
        summarise: aggregates any non-empty batch of a group's rows into a summary. A batch is a list of dicts, or with
            ``arrays`` a dict of NumPy arrays, in which decimals are floats and missing numbers are NaN.
        combine: merges two summaries, given in any order. It may mutate and return either argument.
        finish: computes the metrics, keyed by name, from a group's fully merged summary.
        returns: the schema of those metrics, as DDL such as "row_count bigint, spread double".
        reads: the columns that ``summarise`` needs; defaults to all columns.
    """

    summarise: Callable[[Any], Summary]
    combine: Callable[[Summary, Summary], Summary]
    finish: Callable[[Summary], Mapping[str, object]]
    returns: str
    reads: Sequence[str] = ()
    arrays: bool = False


def evaluate_in_python(
    rows: DataFrame, keys: Sequence[str], evaluator: PythonEvaluator
) -> DataFrame:
    """Return one row per non-empty group with its keys and the evaluator's metrics. Null is a regular key value.

    Rows are aggregated map-side, one Arrow batch at a time, and only summaries are shuffled. These are combined in
    a two-stage streaming merge, so no task holds all of a group's rows or summaries in memory.
    """
    input_columns = list(evaluator.reads or rows.columns)
    require_columns(rows.columns, [*keys, *input_columns], "the evaluated input")
    metrics_schema = StructType.fromDDL(evaluator.returns)
    # The constant makes the whole table one group if there are no keys.
    group_keys = [
        expr(value).alias(f"key{index}")
        for index, value in enumerate(["TRUE", *map(quoted, keys)])
    ]
    projected_df = rows.select(
        *group_keys, struct(*map(quoted, input_columns)).alias("row")
    )
    key_schema = projected_df.schema[:-1]
    summary_schema = StructType(list(key_schema)).add("summary", "binary")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, summary = _combine_summaries(evaluator, key_schema, batches)
        yield key.append_column("summary", [cloudpickle.dumps(summary)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, summary = _combine_summaries(evaluator, key_schema, batches)
        metrics = dict(evaluator.finish(summary))
        if metrics.keys() != set(metrics_schema.names):
            raise ValueError(
                f"the evaluator returned {', '.join(metrics)} instead of {', '.join(metrics_schema.names)}"
            )
        yield key.append_column(
            "numbers", pa.array([metrics], pa.struct(to_arrow_schema(metrics_schema)))
        )

    partial_df = projected_df.mapInArrow(
        partial(_summarise_batches, evaluator), summary_schema
    )
    salted_groups = partial_df.withColumn(
        "lane", spark_partition_id() % NUM_SALT_BUCKETS
    ).groupBy(*key_schema.names, "lane")
    groups = salted_groups.applyInArrow(merge, summary_schema).groupBy(
        *key_schema.names
    )
    metrics_df = groups.applyInArrow(
        finish, StructType(list(key_schema)).add("numbers", metrics_schema)
    )
    return metrics_df.select(*key_schema.names[1:], "numbers.*").toDF(
        *keys, *metrics_schema.names
    )


def _summarise_batches(
    evaluator: PythonEvaluator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = {}

    def flush(key_schema: pa.Schema) -> pa.RecordBatch:
        columns = [
            *map(pa.array, zip(*buffer), key_schema.types),
            pa.array(list(map(cloudpickle.dumps, buffer.values()))),
        ]
        buffer.clear()
        return pa.record_batch(columns, [*key_schema.names, "summary"])

    for batch in batches:
        keys = batch.drop_columns("row")
        indexed_keys = pa.table(
            keys.append_column("place", pa.array(np.arange(len(batch))))
        )
        groups = indexed_keys.group_by(keys.schema.names, use_threads=False).aggregate(
            [("place", "list")]
        )
        for key, indices in zip(
            zip(*groups.select(keys.schema.names).to_pydict().values()),
            groups["place_list"],
        ):
            summary = evaluator.summarise(
                _to_evaluator_input(batch["row"].take(indices.values), evaluator.arrays)
            )
            buffer[key] = (
                evaluator.combine(buffer[key], summary) if key in buffer else summary
            )
        if len(buffer) >= MAX_OPEN_GROUPS:
            yield flush(keys.schema)
    if buffer:
        yield flush(keys.schema)


def _to_evaluator_input(
    rows: pa.StructArray, arrays: bool
) -> list[dict] | dict[str, np.ndarray]:
    if not arrays:
        return rows.to_pylist()
    columns = (
        values.cast(pa.float64()) if pa.types.is_decimal(values.type) else values
        for values in rows.flatten()
    )
    return {
        name: values.to_numpy(zero_copy_only=False)
        for name, values in zip(rows.type.names, columns)
    }


def _combine_summaries(
    evaluator: PythonEvaluator,
    key_schema: StructType,
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.RecordBatch, object]:
    """Return a group's keys as a single-row batch, along with its merged summary."""
    first_batch = next(batches)
    summaries = (
        pickle.loads(summary.as_py())
        for batch in chain([first_batch], batches)
        for summary in batch["summary"]
    )
    return first_batch.select(key_schema.names).slice(0, 1).cast(
        to_arrow_schema(key_schema)
    ), reduce(evaluator.combine, summaries)
