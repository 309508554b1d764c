"""Compare reports with pure-Python reference implementations on ties, nulls, duplicates and boundary timestamps."""

from __future__ import annotations

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, time, timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from statistics import fmean, mean, median, variance

import pyarrow as pa
import pytest

from scorevigil import version5
from scorevigil.plans import (
    calibration,
    casework,
    decisions,
    drift,
    labels,
    quality,
    reports,
    scoring,
    segments,
    thresholds,
    trends,
    versions,
)
from tests import plain_loans as plain
from tests.brute_force import document_scores, group_by
from tests.compare import assert_same_rows
from tests.lending import to_chicago
from tests.plain_loans import (
    METRICS,
    MODEL_START,
    RUN_DATE,
    TABLES,
    filter_time_range,
    changed,
    sum_loan_amounts,
    compute_metrics,
    safe_divide,
)

LOANS = plain.scored()
ROWS = plain.replicate_loans(LOANS)
LOANS_BY_PROCESSING_TIME = plain.with_identity_checks(
    plain.replicate_loans(plain.scored("loan_processing_start_time"))
)
FRAUD_LOANS = [loan for loan in LOANS if loan.fraud]
LAUNCH_LOANS = filter_time_range(LOANS, MODEL_START, plain.LAUNCH_END)
REASON_NAMES = {
    reason_type.id: reason_type.name for reason_type in TABLES["fraud_reason_types"]
}
ROW_NAMES = [
    {"fraud_rate": "fraudrate", "false_positive_rate": "falsepositive_rate"}.get(m, m)
    for m in METRICS
]
REFERENCE_IMPLEMENTATIONS = {}


def register_reference(query):
    return lambda reference_fn: REFERENCE_IMPLEMENTATIONS.setdefault(
        query, reference_fn
    )


def group_by_columns(rows, *columns):
    """Group rows by ``columns`` and return one ``(*key, group_rows)`` tuple per group."""
    groups = group_by(
        rows, lambda row: tuple(getattr(row, column) for column in columns)
    )
    return [(*key, group_rows) for key, group_rows in groups.items()]


def split_by_label(rows):
    return [row for row in rows if row.fraud], [row for row in rows if not row.fraud]


def count_at_or_above(rows, threshold):
    return sum(row.score >= threshold for row in rows)


def ks_statistic(left, right):
    cdf_diffs = (
        abs(
            count_at_or_above(left, r.score) / len(left)
            - count_at_or_above(right, r.score) / len(right)
        )
        for r in left + right
    )
    return max(cdf_diffs) if left and right else None


@register_reference(scoring.scored_table_trial)
def scored_table_trial():
    for r in plain.with_identity_checks(ROWS):
        old_key_score, new_key_score = map(
            document_scores(r.decisions[-1].model_scores).get,
            (plain.OLD_KEY, plain.NEW_KEY),
        )
        loan_fields = (
            r.state,
            r.payment_method,
            r.loan_amount,
            r.product_type,
            *r.risks.values(),
            r.flagged,
        )
        yield r.id, r.time, r.week, r.status, r.issued, r.confirmed, r.fraud, old_key_score, new_key_score, r.score, *loan_fields


@register_reference(reports.weekly_report)
def weekly_report():
    return (
        (week, *compute_metrics(rows)) for week, rows in group_by_columns(ROWS, "week")
    )


@register_reference(reports.confirmed_label_report)
def confirmed_label_report():
    return (
        (week, *compute_metrics([changed(r, fraud=r.confirmed) for r in rows]))
        for week, rows in group_by_columns(ROWS, "week")
    )


@register_reference(reports.weekly_report_per_loan)
def weekly_report_per_loan():
    return (
        (week, len(rows), sum(r.copies - 1 for r in rows), *compute_metrics(rows))
        for week, rows in group_by_columns(LOANS, "week")
    )


@register_reference(reports.weekly_confusion)
def weekly_confusion():
    for week, rows in group_by_columns(ROWS, "week"):
        confusion = Counter((r.flagged, r.fraud) for r in rows)
        amounts = (sum_loan_amounts(rows), sum_loan_amounts(split_by_label(rows)[0]))
        counts = confusion[1, 1], confusion[1, 0], confusion[0, 1], confusion[0, 0]
        yield week, len(rows), *counts, *amounts, safe_divide(
            *amounts[::-1]
        ), confusion[0, 1] / len(rows)


@register_reference(reports.label_cardinality)
def label_cardinality():
    return (
        (week, *map(len, split_by_label(rows)), len({r.fraud for r in rows}))
        for week, rows in group_by_columns(ROWS, "week")
    )


@register_reference(reports.single_class_weeks)
def single_class_weeks():
    return (
        (week, rows[0].fraud, len(rows))
        for week, rows in group_by_columns(ROWS, "week")
        if not all(split_by_label(rows))
    )


@register_reference(reports.bucket_reports)
def bucket_reports():
    quarter_by_month = {
        r.month: r.month.replace(month=(r.month.month - 1) // 3 * 3 + 1)
        for r in LOANS_BY_PROCESSING_TIME
    }
    bucketed_rows = [
        changed(r, day=r.time.date(), quarter=quarter_by_month[r.month])
        for r in LOANS_BY_PROCESSING_TIME
    ]
    for unit in ("day", "month", "quarter"):
        yield from (
            (unit, start, len(rows), *compute_metrics(rows))
            for start, rows in group_by_columns(bucketed_rows, unit)
        )


@register_reference(version5.date_range_report)
def date_range_report():
    rows = filter_time_range(
        LOANS_BY_PROCESSING_TIME, datetime(2019, 9, 15), datetime(2019, 10, 30)
    )
    yield len(rows), len({r.id for r in rows}), *compute_metrics(rows)


@register_reference(version5.seasoned_report)
def seasoned_report():
    first_installments = (
        row
        for row in TABLES["installments"]
        if row.installment_number == 1 and row.installment_date
    )
    seasoned_ids = {
        row.loan_id
        for row in first_installments
        if row.installment_date <= datetime(2019, 11, 12)
    }
    return (
        (week, len(rows), *compute_metrics(rows))
        for week, rows in group_by_columns(
            [r for r in ROWS if r.id in seasoned_ids], "week"
        )
    )


@register_reference(version5.weekly_class_separation)
def weekly_class_separation():
    for week, rows in group_by_columns(ROWS, "week"):
        medians = (
            median(r.score for r in class_rows) if class_rows else None
            for class_rows in split_by_label(rows)
        )
        yield week, ks_statistic(*split_by_label(rows)), *medians


@register_reference(version5.period_report_lagged)
def period_report_lagged():
    boundaries = datetime(2019, 9, 16), datetime(2019, 10, 16), datetime(2019, 11, 15)
    for name, previous, current in zip(
        ROW_NAMES,
        *(
            compute_metrics(filter_time_range(ROWS, *period))
            for period in pairwise(boundaries)
        ),
    ):
        yield name, current, previous, current - previous


@register_reference(version5.baseline_delta)
def baseline_delta():
    recent_rows = filter_time_range(ROWS, datetime(2019, 12, 16), RUN_DATE)
    for name, baseline, current in zip(
        ROW_NAMES,
        compute_metrics(plain.replicate_loans(LAUNCH_LOANS)),
        compute_metrics(recent_rows),
    ):
        yield name, baseline, current, abs(current - baseline)


@register_reference(version5.trailing_30_day_report)
def trailing_30_day_report():
    for day in (
        RUN_DATE - timedelta(offset) for offset in range((RUN_DATE - MODEL_START).days)
    ):
        rows = filter_time_range(ROWS, day - timedelta(30), day)
        yield day.date(), len(rows), *compute_metrics(
            rows, [name for name in METRICS if not name.startswith("auc")]
        )


@register_reference(version5.period_report_backfill)
def period_report_backfill():
    for run_time in (
        datetime(2018, 9, 17) + timedelta(weeks=weeks) for weeks in range(70)
    ):
        for name, end in (("current", run_time), ("prev30", run_time - timedelta(30))):
            if rows := [
                changed(r, fraud=int(r.fraud_since < run_time))
                for r in filter_time_range(ROWS, end - timedelta(30), end)
            ]:
                yield run_time.date(), name, len(rows), *compute_metrics(rows)


@register_reference(version5.weekly_restatement)
def weekly_restatement():
    for week, snapshot_rows in group_by_columns(
        plain.replicate_loans(plain.scored(known_before=datetime(2019, 12, 1))), "week"
    ):
        metrics = (
            (
                len(rows),
                len(split_by_label(rows)[0]),
                *compute_metrics(rows, ["precision", "recall", "auc_roc"]),
            )
            for rows in (snapshot_rows, [r for r in ROWS if r.week == week])
        )
        yield week, *(value for pair in zip(*metrics) for value in pair)


@register_reference(trends.degradation_alerts)
def degradation_alerts():
    rows_by_week = dict(group_by_columns(ROWS, "week"))
    metric_names = METRICS[:5]
    all_weeks = [
        min(rows_by_week) + timedelta(days)
        for days in range(0, (max(rows_by_week) - min(rows_by_week)).days + 1, 7)
    ]
    for name, baseline in zip(
        metric_names, compute_metrics(plain.replicate_loans(LAUNCH_LOANS), metric_names)
    ):
        values = {
            week: compute_metrics(rows_by_week.get(week, []), [name])[0]
            for week in all_weeks
        }
        for is_degraded, weeks in groupby(
            all_weeks, lambda week: values[week] is not None and values[week] < baseline
        ):
            if is_degraded and len(streak := list(weeks)) >= 3:
                yield name, streak[0], streak[-1], len(streak), min(
                    map(values.get, streak)
                ), baseline


@register_reference(segments.segment_report)
def segment_report():
    return (
        (*key, len(rows), *compute_metrics(rows))
        for *key, rows in group_by_columns(ROWS, "partner", "product_type", "week")
    )


@register_reference(segments.segment_drilldown)
def segment_drilldown():
    dimensions = ("partner", "product_type", "state")
    for grouping_set in (
        subset for size in range(4) for subset in combinations(dimensions, size)
    ):
        for *values, rows in group_by_columns(ROWS, *grouping_set):
            dimension_values = map(dict(zip(grouping_set, values)).get, dimensions)
            yield "+".join(grouping_set) or "total", *dimension_values, len(
                rows
            ), *compute_metrics(rows)


@register_reference(segments.identity_tier_report)
def identity_tier_report():
    rows_by_tier = group_by(
        LOANS_BY_PROCESSING_TIME,
        lambda r: next((tier for tier, flag in r.risks.items() if flag == 1), "none"),
    )
    return (
        (tier, len(rows), *compute_metrics(rows)) for tier, rows in rows_by_tier.items()
    )


@register_reference(segments.repeat_borrower_report)
def repeat_borrower_report():
    def classify_borrower(row):
        loan_times = (
            loan.created_date
            for loan in TABLES["loans"]
            if loan.customer_id == row.customer_id
        )
        prior_loan_count = sum(
            loan_time < row.time for loan_time in loan_times if loan_time
        )
        return ["first", "second", *["repeat"] * 8, "serial"][min(prior_loan_count, 10)]

    for name, rows in group_by(ROWS, classify_borrower).items():
        yield name, len(rows), len({r.customer_id for r in rows}), *compute_metrics(
            rows
        )


@register_reference(segments.weakest_slices)
def weakest_slices():
    miss_rate = Fraction(
        sum(not loan.flagged for loan in FRAUD_LOANS), len(FRAUD_LOANS)
    )
    slices = []
    for size in (1, 2):
        for dimensions in combinations(
            ("partner", "payment_method", "product_type", "state"), size
        ):
            for *values, loans in group_by_columns(FRAUD_LOANS, *dimensions):
                key = [
                    *(part for pair in zip(dimensions, values) for part in pair),
                    None,
                    None,
                ][:4]
                missed_count = sum(not loan.flagged for loan in loans)
                slices.append(
                    (
                        *key,
                        len(loans),
                        missed_count,
                        missed_count - miss_rate * len(loans),
                    )
                )
    slices.sort(
        key=lambda row: (-row[-1], [(part is not None, part) for part in row[:4]])
    )
    return (
        (rank, *row[:-1], float(row[-1])) for rank, row in enumerate(slices[:20], 1)
    )


@register_reference(thresholds.roc_points)
def roc_points():
    positives, negatives = split_by_label(ROWS)
    for threshold in {r.score for r in ROWS}:
        tp = count_at_or_above(positives, threshold)
        fp = count_at_or_above(negatives, threshold)
        yield threshold, tp, fp, tp / len(positives), fp / len(negatives), tp / (
            tp + fp
        )


@register_reference(thresholds.threshold_sweep)
def threshold_sweep():
    metric_names = [
        "precision",
        "recall",
        "f1score",
        "false_positive_rate",
        "fraudmissed_dollar",
    ]
    for product, rows in group_by_columns(ROWS, "product_type"):
        for permille in range(5, 505, 5):
            flagged_count = sum(r.score > permille / 1000 for r in rows)
            yield product, permille, flagged_count, *compute_metrics(
                rows, metric_names, lambda r: r.score > permille / 1000
            )


@register_reference(thresholds.best_threshold_by_segment)
def best_threshold_by_segment():
    for *segment, rows in group_by_columns(ROWS, "partner", "product_type"):
        if split_by_label(rows)[0]:
            metrics_by_threshold = {
                x.score: compute_metrics(
                    rows, METRICS[:3], lambda r: r.score >= x.score
                )
                for x in rows
            }
            threshold = max(
                metrics_by_threshold,
                key=lambda score: (metrics_by_threshold[score][2], score),
            )
            yield *segment, threshold, count_at_or_above(
                rows, threshold
            ), *metrics_by_threshold[threshold], *compute_metrics(rows, ["f1score"])


@register_reference(thresholds.best_threshold_by_savings)
def best_threshold_by_savings():
    def compute_savings(flagged_loans):
        return sum_loan_amounts(split_by_label(flagged_loans)[0]) - 150 * len(
            flagged_loans
        )

    for product, loans in group_by_columns(LOANS, "product_type"):
        max_savings, threshold = max(
            (
                compute_savings([loan for loan in loans if loan.score >= x.score]),
                x.score,
            )
            for x in loans
        )
        operating_point = (
            (threshold, count_at_or_above(loans, threshold), max_savings)
            if max_savings > 0
            else (None, 0, 0)
        )
        yield product, *operating_point, compute_savings(
            [loan for loan in loans if loan.flagged]
        )


@register_reference(thresholds.recall_at_false_positive_budget)
def recall_at_false_positive_budget():
    for month, rows in group_by_columns(ROWS, "month"):
        positives, negatives = split_by_label(rows)
        for budget in (1, 5, 10) if positives and negatives else ():
            threshold = min(
                (
                    r.score
                    for r in rows
                    if 100 * count_at_or_above(negatives, r.score)
                    <= budget * len(negatives)
                ),
                default=None,
            )
            rates = (
                (
                    0
                    if threshold is None
                    else count_at_or_above(class_rows, threshold) / len(class_rows)
                )
                for class_rows in (positives, negatives)
            )
            yield month, budget, threshold, *rates


@register_reference(thresholds.score_decile_gains)
def score_decile_gains():
    all_fraud, _ = split_by_label(ROWS)
    for decile, rows in group_by(
        ROWS, lambda x: 1 + 10 * sum(r.score > x.score for r in ROWS) // len(ROWS)
    ).items():
        fraud_count = len(split_by_label(rows)[0])
        scores = sorted(r.score for r in rows)
        lift = fraud_count / len(rows) / (len(all_fraud) / len(ROWS))
        yield decile, len(rows), fraud_count, scores[0], scores[
            -1
        ], lift, count_at_or_above(all_fraud, scores[0]) / len(all_fraud)


@register_reference(thresholds.review_queue_capture)
def review_queue_capture():
    for day, loans in group_by(
        sorted(LOANS, key=lambda x: (-x.score, x.id)), lambda x: x.time.date()
    ).items():
        review_count = math.ceil(len(loans) / 20)
        captured = split_by_label(loans[:review_count])[0]
        missed = split_by_label(loans[review_count:])[0]
        yield day, len(loans), review_count, len(captured + missed), len(
            captured
        ), sum_loan_amounts(captured), sum_loan_amounts(missed)


@register_reference(calibration.calibration_table)
def calibration_table():
    banded_rows = [
        changed(
            r, band=sum(edge < r.score for edge in (0.01, 0.02, 0.05, 0.1, 0.2, 0.5))
        )
        for r in ROWS
    ]
    for month, band, rows in group_by_columns(banded_rows, "month", "band"):
        brier = fmean((r.score - r.fraud) ** 2 for r in rows)
        log_loss = fmean(
            -math.log(abs(1 - r.fraud - min(max(r.score, 0.000001), 0.999999)))
            for r in rows
        )
        yield month, band, len(rows), *compute_metrics(
            rows, ["avg_score", "fraud_rate"]
        ), brier, log_loss


@register_reference(versions.model_version_comparison)
def model_version_comparison():
    for month, rows in group_by_columns(
        [r for r in ROWS if r.score_4 is not None], "month"
    ):
        for version, score_column, other_column in (
            (4, "score_4", "score"),
            (5, "score", "score_4"),
        ):
            exclusively_flagged = [
                r
                for r in rows
                if getattr(r, score_column) > 0.05 >= getattr(r, other_column)
            ]
            metrics = compute_metrics(
                [changed(r, score=getattr(r, score_column)) for r in rows]
            )
            yield month, version, len(rows), *metrics, *map(
                len, split_by_label(exclusively_flagged)
            )


@register_reference(versions.auc_difference_test)
def auc_difference_test():
    def compute_concordance(positive_score, negative_score):
        return Fraction(
            (positive_score > negative_score) + (positive_score >= negative_score), 2
        )

    for product, loans in group_by_columns(
        [loan for loan in LOANS if loan.score_4 is not None], "product_type"
    ):
        positives, negatives = split_by_label(loans)
        if min(len(positives), len(negatives)) >= 2:
            deltas = [
                [
                    compute_concordance(p.score, n.score)
                    - compute_concordance(p.score_4, n.score_4)
                    for n in negatives
                ]
                for p in positives
            ]
            std_error = math.sqrt(
                variance(map(mean, deltas)) / len(positives)
                + variance(map(mean, zip(*deltas))) / len(negatives)
            )
            auc_5 = compute_metrics(loans, ["auc_roc"])[0]
            auc_delta = mean(map(mean, deltas))
            yield product, len(positives), len(
                negatives
            ), auc_5 - auc_delta, auc_5, std_error, safe_divide(auc_delta, std_error)


@register_reference(drift.score_stability_weekly)
def score_stability_weekly():
    edges = [
        sorted(loan.score for loan in LAUNCH_LOANS)[
            math.ceil(k * len(LAUNCH_LOANS) / 10) - 1
        ]
        for k in range(1, 10)
    ]

    def compute_bin_shares(loans):
        bin_counts = Counter(sum(edge < loan.score for edge in edges) for loan in loans)
        return [(bin_counts[index] + 0.5) / (len(loans) + 5) for index in range(10)]

    for week, loans in group_by_columns(LOANS, "week"):
        yield week, len(loans), sum(
            (p - q) * math.log(p / q)
            for p, q in zip(compute_bin_shares(loans), compute_bin_shares(LAUNCH_LOANS))
        )


@register_reference(drift.score_shift_distance)
def score_shift_distance():
    for product, month, loans in group_by_columns(LOANS, "product_type", "month"):
        baseline = [loan for loan in LAUNCH_LOANS if loan.product_type == product]
        yield product, month, len(loans), len(baseline), ks_statistic(loans, baseline)


@register_reference(drift.population_mix_drift)
def population_mix_drift():
    for week, loans in group_by_columns(LOANS, "week"):
        for dimension in ("partner", "product_type", "state", "payment_method"):
            current, baseline = (
                Counter(getattr(loan, dimension) for loan in population)
                for population in (loans, LAUNCH_LOANS)
            )
            total_variation = (
                sum(
                    abs(
                        current[value] / len(loans)
                        - baseline[value] / len(LAUNCH_LOANS)
                    )
                    for value in current | baseline
                )
                / 2
            )
            yield week, dimension, total_variation, sum(
                count for value, count in current.items() if value not in baseline
            )


@register_reference(labels.label_agreement)
def label_agreement():
    for month, loans in group_by_columns(LOANS, "month"):
        counts = Counter((loan.fraud, loan.confirmed) for loan in loans)
        fraud_rate = fmean(loan.fraud for loan in loans)
        confirmed_rate = fmean(loan.confirmed for loan in loans)
        observed = (counts[1, 1] + counts[0, 0]) / len(loans)
        expected = fraud_rate * confirmed_rate + (1 - fraud_rate) * (1 - confirmed_rate)
        yield month, counts[1, 1], counts[1, 0], counts[0, 1], counts[
            0, 0
        ], safe_divide(observed - expected, 1 - expected)


@register_reference(labels.hindsight_report)
def hindsight_report():
    for month, loans in group_by_columns(LOANS, "month"):
        unlabelled_at_scoring = [
            loan
            for loan in loans
            if loan.fraud_since > to_chicago(loan.decisions[-1].created_at)
        ]
        metrics = (
            (len(population), *compute_metrics(population, ["recall", "auc_roc"]))
            for population in (loans, unlabelled_at_scoring)
        )
        yield month, *(value for pair in zip(*metrics) for value in pair)


@register_reference(version5.label_maturity_curve)
def label_maturity_curve():
    for days in (7, 14, 30, 64, 90, 180):
        mature_loans = (
            loan for loan in LOANS if loan.time + timedelta(days) <= RUN_DATE
        )
        relabelled = [
            changed(loan, fraud=loan.fraud_since <= loan.time + timedelta(days))
            for loan in mature_loans
        ]
        for month, loans in group_by_columns(relabelled, "month"):
            yield month, days, len(loans), len(
                split_by_label(loans)[0]
            ), *compute_metrics(loans, ["fraud_rate", "precision"])


@register_reference(version5.matured_fraud_rate)
def matured_fraud_rate():
    cohorts = dict(group_by_columns(LOANS, "week"))
    ages = {week: min((RUN_DATE.date() - week).days // 7, 26) for week in cohorts}

    def count_known_fraud(week, age):
        return sum(
            loan.fraud_since < datetime.combine(week + timedelta(weeks=age), time())
            for loan in cohorts[week]
        )

    def compute_development_factor(age):
        return safe_divide(
            *(
                sum(
                    count_known_fraud(week, lag) for week in cohorts if ages[week] > age
                )
                for lag in (age + 1, age)
            ),
            1,
        )

    for week, age in ages.items():
        if age >= 1:
            projected_fraud = count_known_fraud(week, age) * math.prod(
                map(compute_development_factor, range(age, 26))
            )
            yield week, age, len(cohorts[week]), count_known_fraud(
                week, age
            ), projected_fraud / len(cohorts[week])


@register_reference(casework.top_missed_fraud)
def top_missed_fraud():
    for week, loans in group_by_columns(
        [
            loan
            for loan in FRAUD_LOANS
            if not loan.flagged and loan.loan_amount is not None
        ],
        "week",
    ):
        for rank, loan in enumerate(
            sorted(loans, key=lambda loan: (-loan.loan_amount, loan.id))[:10], 1
        ):
            yield week, rank, loan.id, loan.customer_id, loan.loan_amount, loan.score, loan.issued


def reason_names(loan):
    return {
        REASON_NAMES.get(reason.customer_fraud_reason_type_id)
        for reason in loan.reasons
    }


@register_reference(casework.loan_fraud_reasons)
def loan_fraud_reasons():
    for loan in FRAUD_LOANS:
        names = sorted(reason_names(loan) - {None})
        first_reason_at = None if loan.fraud_since == datetime.max else loan.fraud_since
        yield loan.id, loan.score, loan.flagged, ",".join(names) or None, len(
            names
        ), first_reason_at


@register_reference(casework.recall_by_fraud_reason)
def recall_by_fraud_reason():
    for month, name, loans in group_by_columns(
        [changed(x, name=name) for x in FRAUD_LOANS for name in reason_names(x)],
        "month",
        "name",
    ):
        true_positives = sum(loan.flagged for loan in loans)
        yield month, name, len(loans), true_positives, true_positives / len(
            loans
        ), sum_loan_amounts(x for x in loans if not x.flagged)


@register_reference(decisions.score_key_rollout)
def score_key_rollout():
    for week, weekly_decisions in group_by(
        plain.DECISIONS, lambda d: plain.monday(d.created_at)
    ).items():
        key_counts = Counter(
            (d.old is not None, d.new is not None) for d in weekly_decisions
        )
        dual_scored = [d for d in weekly_decisions if None not in (d.old, d.new)]
        total_abs_diff = sum(abs(d.old - d.new) for d in dual_scored)
        disagreements = sum((d.old > 0.05) != (d.new > 0.05) for d in dual_scored)
        yield week, key_counts[1, 0], key_counts[0, 1], key_counts[1, 1], key_counts[
            0, 0
        ], safe_divide(total_abs_diff, len(dual_scored)), disagreements


@register_reference(decisions.rescoring_flips)
def rescoring_flips():
    for application_id, history in plain.DECISIONS_BY_APPLICATION.items():
        if len(scores := [d.score for d in history if d.score is not None]) >= 2:
            flips = sum((a > 0.05) != (b > 0.05) for a, b in pairwise(scores))
            yield application_id, len(scores), scores[0], scores[-1], flips, max(
                abs(a - b) for a, b in pairwise(scores)
            )


@register_reference(version5.previous_model_verdicts)
def previous_model_verdicts():
    for d in plain.DECISIONS:
        if d.created_at > MODEL_START and d.score_4 is not None:
            yield d.id, d.created_at.date().replace(day=1), d.score_4, int(
                d.score_4 > 0.05
            )


@register_reference(quality.scoring_coverage_funnel)
def scoring_coverage_funnel():
    for week, loans in group_by_columns(plain.get_monitored_loans(), "week"):
        status_counts = Counter(loan.fate for loan in loans)
        counts = (
            status_counts[status]
            for status in (
                "no_application",
                "no_customer",
                "no_decision",
                "no_score",
                "scored",
            )
        )
        superseded_score_count = sum(
            x.fate == "no_score" and any(d.score is not None for d in x.decisions)
            for x in loans
        )
        yield week, len(loans), *counts, superseded_score_count


@register_reference(version5.data_freshness)
def data_freshness():
    timestamps_by_source = {
        "scored_table": [r.time for r in ROWS],
        "loans": [loan.created_date for loan in TABLES["loans"]],
    }
    for table in ("fraud_decisions", "customer_fraud_reasons", "confirmed_fraud_logs"):
        timestamps_by_source[table] = [row.created_at for row in TABLES[table]]
    for name, timestamps in timestamps_by_source.items():
        earliest, *_, latest = sorted(filter(None, timestamps))
        yield name, len(timestamps), timestamps.count(None), earliest, latest, (
            RUN_DATE.date() - latest.date()
        ).days


@register_reference(quality.source_quality_checks)
def source_quality_checks():
    def flag_duplicates(keys):
        return [
            key is not None and key in keys[:index] for index, key in enumerate(keys)
        ]

    def has_amount_mismatch(loan):
        return (
            None not in (loan.loan_amount, loan.amount_cents)
            and 100 * loan.loan_amount != loan.amount_cents
        )

    loans = TABLES["loans"]
    raw_decisions = plain.RAW_DECISIONS
    identity_checks = TABLES["identity_risk"]
    failures_by_check = {
        "loan_without_application": [
            loan.customer_application_id not in plain.APPLICATIONS for loan in loans
        ],
        "loan_without_customer": [
            loan.customer_id not in plain.CUSTOMERS for loan in loans
        ],
        "loan_undated": [loan.created_date is None for loan in loans],
        "amount_mismatch": list(map(has_amount_mismatch, loans)),
        "decision_repeated": flag_duplicates([d.id for d in raw_decisions]),
        "decision_without_application": [
            d.customer_application_id not in plain.APPLICATIONS for d in raw_decisions
        ],
        "decision_undated": [d.created_at is None for d in raw_decisions],
        "document_unreadable": [
            document_scores(d.model_scores) is None for d in raw_decisions
        ],
        "score_out_of_range": [
            d.raw is not None and not 0 <= d.raw <= 1 for d in raw_decisions
        ],
        "reason_without_customer": [
            r.customer_id not in plain.CUSTOMERS
            for r in TABLES["customer_fraud_reasons"]
        ],
        "extra_log": flag_duplicates(
            [log.customer_id for log in TABLES["confirmed_fraud_logs"]]
        ),
        "extra_newest_risk": flag_duplicates(
            [
                r.customer_application_id if r.row_num_recent == 1 else None
                for r in identity_checks
            ]
        ),
    }
    return (
        (name, len(failure_flags), sum(failure_flags))
        for name, failure_flags in failures_by_check.items()
    )


@register_reference(decisions.first_decision_report)
def first_decision_report():
    fraud_customer_ids = {
        reason.customer_id for reason in TABLES["customer_fraud_reasons"]
    }
    log_counts = Counter(log.customer_id for log in TABLES["confirmed_fraud_logs"])
    rows = []
    for loan in plain.get_monitored_loans():
        if loan.fate in ("scored", "no_score"):
            candidate_scores = {
                "first": loan.decisions[0].score,
                "newest": loan.decisions[-1].score,
            }
            scores = {
                decision_used: score
                for decision_used, score in candidate_scores.items()
                if score is not None
            }
            predictions = [score > 0.05 for score in scores.values()]
            loan = changed(
                loan,
                fraud=int(loan.customer_id in fraud_customer_ids),
                copies=max(log_counts[loan.customer_id], 1),
            )
            rows += [
                changed(loan, used=decision_used, score=score, verdicts=predictions)
                for decision_used, score in scores.items()
            ]
    for week, decision_used, group_rows in group_by_columns(
        plain.replicate_loans(rows), "week", "used"
    ):
        prediction_pairs = [
            row.verdicts for row in group_rows if len(row.verdicts) == 2
        ]
        yield week, decision_used, len(group_rows), *compute_metrics(group_rows), len(
            prediction_pairs
        ), sum(old != new for old, new in prediction_pairs)


@register_reference(thresholds.threshold_backtest)
def threshold_backtest():
    metric_names = ["precision", "recall", "f1score", "fraudmissed_dollar"]
    for month, rows in group_by_columns(ROWS, "month"):
        train_end = (month - timedelta(45)).replace(day=1)
        train_rows = [row for row in ROWS if row.time.date() < train_end]
        if known_fraud := [row for row in train_rows if row.fraud_since.date() < month]:
            _, threshold = max(
                (
                    Fraction(
                        2 * count_at_or_above(known_fraud, score),
                        len(known_fraud) + count_at_or_above(train_rows, score),
                    ),
                    score,
                )
                for score in {row.score for row in train_rows}
            )
            retuned_metrics = compute_metrics(
                rows, metric_names, lambda row: row.score >= threshold
            )
            yield month, len(train_rows), len(
                rows
            ), threshold, *retuned_metrics, *compute_metrics(rows, metric_names)


@register_reference(casework.missed_fraud_waves)
def missed_fraud_waves():
    def get_missed_fraud(loans):
        return [loan for loan in loans if loan.fraud and not loan.flagged]

    for partner, loans in group_by_columns(LOANS, "partner"):
        loans_by_day, baseline_rate = group_by(
            loans, lambda loan: loan.time.date()
        ), Fraction(len(get_missed_fraud(loans)), len(loans))
        max_excess, peak_window = 0, None
        for end_day in sorted(loans_by_day):
            window_loans = []
            for start_day in sorted(
                (day for day in loans_by_day if day <= end_day), reverse=True
            ):
                window_loans += loans_by_day[start_day]
                missed = get_missed_fraud(window_loans)
                if (
                    excess := len(missed) - len(window_loans) * baseline_rate
                ) > max_excess:
                    outside_rate = safe_divide(
                        len(get_missed_fraud(loans)) - len(missed),
                        len(loans) - len(window_loans),
                    )
                    max_excess = excess
                    peak_window = (
                        start_day,
                        end_day,
                        len(window_loans),
                        len(missed),
                        float(excess),
                        sum_loan_amounts(missed),
                        outside_rate,
                    )
        if peak_window:
            yield partner, *peak_window


@register_reference(version5.weekly_exposure)
def weekly_exposure():
    for week, rows in group_by_columns(ROWS, "week"):
        missed = [row for row in rows if row.fraud and not row.flagged]
        amounts, missed_amounts = (
            [float(r.loan_amount) for r in subset if r.loan_amount is not None]
            for subset in (rows, missed)
        )
        top_state_share = safe_divide(
            max(Counter(row.state for row in missed).values(), default=0), len(missed)
        )
        median_amount = median(amounts) if amounts else None
        yield week, fmean(row.issued for row in rows), median_amount, max(
            missed_amounts, default=None
        ), top_state_share


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward):
    """Yield a result future per selected query. Queries run concurrently because they mostly wait on small tables."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, awkward).toArrow(), query
            )
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_reference_implementation(outcomes, query):
    expected = list(zip(*REFERENCE_IMPLEMENTATIONS[query](), strict=True))
    actual = outcomes[query].result()
    assert_same_rows(actual, pa.table(expected, schema=actual.schema))
