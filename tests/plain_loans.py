"""Pure-Python reference for scored loans and their metrics on the edge-case tables, without Spark or SQL."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import fmean
from types import SimpleNamespace

from tests.brute_force import auc_pr, auc_roc, document_scores, group_by
from tests.lending import (
    NEW_KEY,
    OLD_KEY,
    PREVIOUS_KEY,
    generate_edge_case_rows,
    to_chicago,
)

MODEL_START = datetime(2018, 9, 15)
LAUNCH_END = datetime(2018, 11, 14)
RUN_DATE = datetime(2020, 1, 15)
TABLES = {
    name: [SimpleNamespace(**row) for row in rows]
    for name, rows in generate_edge_case_rows().items()
}
APPLICATIONS = {row.id: row for row in TABLES["customer_applications"]}
CUSTOMERS = {row.id: row for row in TABLES["customers"]}
METRICS = (
    "precision recall f1score auc_pr auc_roc fraud_rate avg_score false_positive_rate fraudmissed_dollar "
    "fraudmissed_dollar_rate"
).split()


def changed(row: SimpleNamespace, **overrides) -> SimpleNamespace:
    return SimpleNamespace(**{**vars(row), **overrides})


def monday(timestamp: datetime) -> date:
    return timestamp.date() - timedelta(timestamp.weekday())


def safe_divide(numerator, denominator, default=None):
    return float(numerator / denominator) if denominator else default


def sum_loan_amounts(rows):
    return sum(row.loan_amount or 0 for row in rows)


def filter_time_range(rows, start: datetime, end: datetime) -> list:
    return [row for row in rows if start <= row.time < end]


def _with_scores(decision: SimpleNamespace) -> SimpleNamespace:
    """Add the parsed scores with NaN mapped to None, plus ``raw``, the monitored model's score with NaN preserved."""
    scores = document_scores(decision.model_scores) or {}
    raw_score = scores.get(OLD_KEY, scores.get(NEW_KEY))
    score_fields = {
        "score": raw_score,
        "old": scores.get(OLD_KEY),
        "new": scores.get(NEW_KEY),
        "score_4": scores.get(PREVIOUS_KEY),
    }
    return changed(
        decision,
        raw=raw_score,
        **{name: None if math.isnan(x or 0) else x for name, x in score_fields.items()},
    )


RAW_DECISIONS = list(map(_with_scores, TABLES["fraud_decisions"]))
DECISIONS = sorted(
    {d.id: d for d in RAW_DECISIONS if d.created_at}.values(),
    key=lambda d: (d.created_at, d.id),
)
DECISIONS_BY_APPLICATION = group_by(
    (d for d in DECISIONS if d.customer_application_id),
    lambda d: d.customer_application_id,
)


def get_monitored_loans(
    time_column: str = "created_date", known_before: datetime | None = None
) -> list[SimpleNamespace]:
    """Return every loan after the model start, with its qualifying ``decisions`` and scoring status (``fate``)."""

    def filter_as_of(rows, column="created_at"):
        return [
            row
            for row in rows
            if not known_before or (getattr(row, column) or datetime.max) < known_before
        ]

    reasons_by_customer = group_by(
        filter_as_of(TABLES["customer_fraud_reasons"]),
        lambda reason: reason.customer_id,
    )
    log_counts = Counter(
        log.customer_id for log in filter_as_of(TABLES["confirmed_fraud_logs"])
    )
    loans = []
    for loan in filter_as_of(TABLES["loans"], "created_date"):
        loan_time = getattr(loan, time_column)
        if not loan_time or loan_time <= MODEL_START:
            continue
        history = filter_as_of(
            DECISIONS_BY_APPLICATION.get(loan.customer_application_id, []), "loaded_at"
        )
        decisions = [
            decision
            for decision in history
            if to_chicago(decision.created_at) >= loan_time
        ]
        application = APPLICATIONS.get(loan.customer_application_id)
        customer = CUSTOMERS.get(loan.customer_id)
        funnel_checks = {
            "no_application": application,
            "no_customer": customer,
            "no_decision": decisions,
        }
        funnel_checks["no_score"] = decisions and decisions[-1].score is not None
        scoring_status = next(
            (name for name, passed in funnel_checks.items() if not passed), "scored"
        )
        loan = changed(
            loan,
            time=loan_time,
            week=monday(loan_time),
            month=loan_time.date().replace(day=1),
        )
        if scoring_status == "scored":
            customer_reasons = reasons_by_customer.get(loan.customer_id, [])
            loan = changed(
                loan,
                score=decisions[-1].score,
                score_4=decisions[-1].score_4,
                flagged=int(decisions[-1].score > 0.05),
                fraud=int(bool(customer_reasons)),
                reasons=customer_reasons,
                fraud_since=min(
                    filter(None, (reason.created_at for reason in customer_reasons)),
                    default=datetime.max,
                ),
                confirmed=int(
                    bool(
                        customer.high_confidence_fraud_indicator
                        or log_counts[loan.customer_id]
                    )
                ),
                copies=max(log_counts[loan.customer_id], 1),
                issued=int(
                    loan.status in ("current", "late", "paid_off", "charged_off")
                ),
                partner=application.partner,
                product_type=application.product_type,
            )
        loans.append(changed(loan, fate=scoring_status, decisions=decisions))
    return loans


def scored(*args, **kwargs) -> list[SimpleNamespace]:
    return [
        loan for loan in get_monitored_loans(*args, **kwargs) if loan.fate == "scored"
    ]


def replicate_loans(loans) -> list[SimpleNamespace]:
    return [loan for loan in loans for _ in range(loan.copies)]


def with_identity_checks(rows) -> list[SimpleNamespace]:
    """Left join rows to their latest identity checks (one row per match), adding the three tier flags as ``risks``."""
    tiers = ("high", "medium", "low")
    latest_checks = (
        check for check in TABLES["identity_risk"] if check.row_num_recent == 1
    )
    checks_by_application = group_by(
        latest_checks, lambda check: check.customer_application_id
    )
    return [
        changed(
            row,
            risks={
                tier: getattr(check, f"risk_summary_identity_{tier}", None)
                for tier in tiers
            },
        )
        for row in rows
        for check in checks_by_application.get(row.customer_application_id, [None])
    ]


def compute_metrics(
    rows, metric_names=METRICS, is_flagged=lambda row: row.score > 0.05
) -> list:
    """Compute the requested metrics, returning None for each if ``rows`` is empty."""
    fraud_rows = [row for row in rows if row.fraud]
    flagged_count = sum(map(is_flagged, rows))
    missed_rows = [row for row in fraud_rows if not is_flagged(row)]
    true_positives = len(fraud_rows) - len(missed_rows)
    labelled_scores = [(row.fraud, row.score) for row in rows]
    formulas = {
        "precision": lambda: safe_divide(true_positives, flagged_count, 0),
        "recall": lambda: safe_divide(true_positives, len(fraud_rows), 0),
        "f1score": lambda: safe_divide(
            2 * true_positives, flagged_count + len(fraud_rows), 0
        ),
        "auc_pr": lambda: auc_pr(labelled_scores),
        "auc_roc": lambda: auc_roc(labelled_scores),
        "fraud_rate": lambda: len(fraud_rows) / len(rows),
        "avg_score": lambda: fmean(row.score for row in rows),
        "false_positive_rate": lambda: safe_divide(
            flagged_count - true_positives, len(rows) - len(fraud_rows)
        ),
        "fraudmissed_dollar": lambda: float(sum_loan_amounts(missed_rows)),
        "fraudmissed_dollar_rate": lambda: safe_divide(
            100 * sum_loan_amounts(missed_rows), sum_loan_amounts(fraud_rows)
        ),
    }
    return [formulas[name]() if rows else None for name in metric_names]
