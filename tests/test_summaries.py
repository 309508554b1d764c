"""User-defined Python evaluators give the same results on Spark as on a full group in memory."""

from __future__ import annotations

import math
import operator
from collections import Counter
from dataclasses import replace
from functools import reduce
from statistics import correlation

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from scorevigil.operators import summaries
from scorevigil.operators.summaries import PythonEvaluator, evaluate_in_python
from scorevigil.plans import associations
from scorevigil.plans.custom import python_metrics
from scorevigil.sources.tables import MissingColumnError
from tests import plain_loans
from tests.brute_force import group_by
from tests.compare import physical_plan

COUNT_EVALUATOR = PythonEvaluator(
    len, operator.add, lambda count: {"rows": count}, "rows bigint"
)
ROW_STRATEGY = st.fixed_dictionaries(
    {
        "suspected_fraud": st.integers(0, 1),
        "prediction": st.integers(0, 1),
        "score_5": st.sampled_from([0.1, 0.1, 0.7, -1.0]),
        "loan_amount": st.sampled_from([None, 0, -199.99, 1e6 + 0.01]),
        "state": st.sampled_from([None, "", "S01", "s01"]),
    }
)


def pearson(pairs: list[tuple]) -> float | None:
    return (
        correlation(*zip(*pairs))
        if pairs and all(len(set(values)) > 1 for values in zip(*pairs))
        else None
    )


@given(st.lists(st.lists(ROW_STRATEGY, min_size=1, max_size=5), min_size=1, max_size=4))
def test_association_metrics_match_definitions_for_any_batching(batches):
    rows = sum(batches, [])
    state_counts = Counter(row["state"] for row in rows if row["prediction"])
    proportions = [count / state_counts.total() for count in state_counts.values()]
    score_amount_pairs = [
        (row["score_5"], row["loan_amount"])
        for row in rows
        if row["loan_amount"] is not None
    ]
    expected = {
        "row_count": len(rows),
        "matthews": pearson(
            [(row["suspected_fraud"], row["prediction"]) for row in rows]
        )
        or 0,
        "score_amount_correlation": pearson(score_amount_pairs),
        "flagged_state_entropy": (
            -sum(p * math.log(p) for p in proportions) if proportions else None
        ),
    }
    actual = associations.finish(
        reduce(associations.combine, map(associations.summarise, batches))
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_numpy_metric_matches_python_reference_for_custom_grouping(spark, awkward):
    def sum_weighted_errors(loans):
        weights = np.abs(np.nan_to_num(loans["loan_amount"]))
        return np.array(
            [
                weights @ (loans["score_5"] - loans["suspected_fraud"]) ** 2,
                weights.sum(),
            ]
        )

    def finalize(sums):
        return {"brier": sums[0] / sums[1]}

    brier_evaluator = PythonEvaluator(
        sum_weighted_errors, np.add, finalize, "brier double", arrays=True
    )
    actual = python_metrics(
        spark, awkward, brier_evaluator, ["product_type", "issued"]
    ).collect()
    groups = group_by(
        plain_loans.replicate_loans(plain_loans.scored()),
        lambda loan: (loan.product_type, loan.issued),
    )
    assert len(actual) == len(groups) and (None, 1) in groups
    for product, issued, brier_score in actual:
        weighted_loans = [
            (abs(float(loan.loan_amount or 0)), loan)
            for loan in groups[product, issued]
        ]
        squared_error_sum = sum(
            weight * (loan.score - loan.fraud) ** 2 for weight, loan in weighted_loans
        )
        assert brier_score == pytest.approx(
            squared_error_sum / sum(weight for weight, _ in weighted_loans)
        )


def test_evaluator_aggregates_bounded_batches_before_shuffle(spark):
    class BatchSizes(list):
        """A partial aggregate type that executors cannot import."""

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    batch_size_evaluator = PythonEvaluator(
        lambda rows: BatchSizes([len(rows)]),
        operator.iadd,
        lambda batch_sizes: {"largest": max(batch_sizes), "rows": sum(batch_sizes)},
        "rows bigint, largest bigint",
    )
    result_df = evaluate_in_python(
        session.range(30_000, numPartitions=5), [], batch_size_evaluator
    )
    assert result_df.collect() == [(30_000, 500)]
    assert "MapInArrow" in physical_plan(result_df).split("Exchange")[-1]


def test_handles_edge_case_keys_and_exceeding_max_open_groups(spark, monkeypatch):
    monkeypatch.setattr(summaries, "MAX_OPEN_GROUPS", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = session.range(200, numPartitions=2).selectExpr(
        "array(DOUBLE('NaN'), NULL, 1D)[INT(id % 3)] AS `odd.name`",
        "timestamp_micros(id % 4) AS summary",
        "id AS row",
    )
    result_df = evaluate_in_python(df, ["odd.name", "summary"], COUNT_EVALUATOR)
    assert result_df.columns == ["odd.name", "summary", "rows"]
    expected_df = df.groupBy("`odd.name`", "summary").count()
    assert sorted(str(tuple(row)) for row in result_df.collect()) == sorted(
        str(tuple(row)) for row in expected_df.collect()
    )


def test_empty_input_returns_no_groups_and_invalid_evaluator_raises(spark):
    assert evaluate_in_python(spark.range(0), [], COUNT_EVALUATOR).collect() == []
    with pytest.raises(MissingColumnError, match="amount"):
        evaluate_in_python(
            spark.range(1), [], replace(COUNT_EVALUATOR, reads=["amount"])
        )
    with pytest.raises(PythonException, match="returned rows instead of loans"):
        evaluate_in_python(
            spark.range(1), [], replace(COUNT_EVALUATOR, returns="loans bigint")
        ).collect()
