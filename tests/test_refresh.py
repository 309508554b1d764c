"""Query plan tests ensuring a score refresh never buffers all documents or all applications in a single task."""

from __future__ import annotations

import re

from scorevigil.jobs import scores
from scorevigil.operators.decisions import DECISION_COLUMNS
from scorevigil.plans.scoring import scored_loans
from scorevigil.sources.tables import Tables
from scorevigil.version5 import LAST_PUBLISHED, SETTINGS
from tests.compare import physical_plan


def test_semi_join_on_changed_applications_does_not_sort_documents(
    spark, awkward, tmp_path, monkeypatch
):
    session, captured_sources = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        scores,
        "scored_loans",
        lambda *args: captured_sources.append(args[1]) or scored_loans(*args),
    )
    table = scores.get_scores_table(session, str(tmp_path))
    scores.refresh_scores(
        table, Tables.in_folder(session, awkward), LAST_PUBLISHED, SETTINGS
    )
    plan = physical_plan(captured_sources[0].read("fraud_decisions", *DECISION_COLUMNS))
    assert "LeftSemi" in plan and "Sort" not in plan


def test_applications_are_not_broadcast_even_when_files_are_small(spark, awkward):
    plan = physical_plan(scored_loans(spark, awkward, SETTINGS))
    joins = re.findall(
        r"(\w+Join) \[customer_application_id#\w+\], \[customer_application_id#", plan
    )
    assert joins == ["SortMergeJoin"]
