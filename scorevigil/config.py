"""Monitoring configuration: model settings, column roles, reporting periods and report variants."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import astuple, dataclass, replace
from datetime import date, timedelta
from enum import Enum

from scorevigil.functions.times import DateRange

# Published metric sets, in report order.
CORE_METRICS = (
    "precision",
    "recall",
    "f1score",
    "auc_pr",
    "auc_roc",
    "fraud_rate",
    "avg_score",
)
STANDARD_METRICS = (
    *CORE_METRICS,
    "false_positive_rate",
    "fraudmissed_dollar",
    "fraudmissed_dollar_rate",
)
DOLLAR_METRICS = (*CORE_METRICS, "fraudrate_dollar", "fraudmissed_dollar")


@dataclass(frozen=True)
class Settings:
    """Settings for the monitored model and its evaluation date.

    Attributes:
        model_start: only loans after 00:00 on this date are monitored.
        threshold: a loan is flagged when its score is strictly greater than this value.
        run_date: the end date of rolling periods; defaults to today.
        old_score_key: the model's original key in the score documents; takes precedence if both keys are present.
        new_score_key: the key that replaced ``old_score_key``.
        previous_model_key: the key of the previous model version.
        loan_zone: the time zone of the loans' local timestamps. Decisions are stored in UTC.
    """

    model_start: date = date(2018, 9, 15)
    threshold: float = 0.05
    run_date: date | None = None
    old_score_key: str = "fraud/5.0.0"
    new_score_key: str = "fraud/5.0.0/b"
    previous_model_key: str = "fraud/4.1.0"
    loan_zone: str = "America/Chicago"

    def __post_init__(self) -> None:
        if type(self.model_start) is not date or type(self.as_of) is not date:
            raise TypeError(
                "model_start and run_date must be dates, without a time of day"
            )
        if not math.isfinite(self.threshold):
            raise ValueError("the threshold must be a finite number")

    @property
    def as_of(self) -> date:
        """The run date, or today if unset."""
        return self.run_date or date.today()


DEFAULTS = Settings()


@dataclass(frozen=True)
class Roles:
    """Mapping from metric inputs to the columns of a scored DataFrame.

    Rows are weighted by the ``weight`` column, or have weight 1 if it is unset. Without an ``amount``
    column, all amounts are treated as null.
    """

    label: str = "suspected_fraud"
    prediction: str = "prediction"
    score: str = "score_5"
    time: str = "created_date"
    amount: str | None = "loan_amount"
    weight: str | None = None

    @property
    def columns(self) -> list[str]:
        """The distinct column names assigned to a role."""
        return list(dict.fromkeys(filter(None, astuple(self))))


PER_LOAN = Roles()
WEIGHTED_BY_COPIES = Roles(weight="copies")


class Anchor(Enum):
    """A reference date from which period bounds are offset."""

    RUN_DATE = "run date"
    MODEL_START = "model start"
    FIRST_SCORED = "day of the earliest scored loan"


@dataclass(frozen=True)
class Period:
    """A relative date range with (anchor, offset in days) bounds; open-ended if ``end`` is None."""

    start: tuple[Anchor, int]
    end: tuple[Anchor, int] | None = None
    include_start: bool = True

    @property
    def depends_on_data(self) -> bool:
        """Whether resolving this period requires the date of the earliest scored loan."""
        return any(
            bound and bound[0] is Anchor.FIRST_SCORED
            for bound in (self.start, self.end)
        )

    def dates(
        self, settings: Settings, first_scored_date: date | None = None
    ) -> DateRange:
        """Resolve the period to a date range. With no scored loans, ``first_scored_date`` is the model start."""
        anchor_dates = {
            Anchor.RUN_DATE: settings.as_of,
            Anchor.MODEL_START: settings.model_start,
            Anchor.FIRST_SCORED: first_scored_date or settings.model_start,
        }
        start, end = (
            bound and anchor_dates[bound[0]] + timedelta(bound[1])
            for bound in (self.start, self.end)
        )
        return DateRange(start, end, self.include_start)


LAST_30_DAYS = Period((Anchor.RUN_DATE, -30), (Anchor.RUN_DATE, 0))
PREVIOUS_30_DAYS = Period((Anchor.RUN_DATE, -60), (Anchor.RUN_DATE, -30))
FIRST_30_DAYS = Period((Anchor.FIRST_SCORED, 0), (Anchor.FIRST_SCORED, 30))
SECOND_30_DAYS = Period((Anchor.FIRST_SCORED, 30), (Anchor.FIRST_SCORED, 60))
AFTER_FIRST_30_DAYS = Period((Anchor.FIRST_SCORED, 30))
LAUNCH = Period((Anchor.MODEL_START, 0), (Anchor.MODEL_START, 60))


@dataclass(frozen=True)
class Variant:
    """Configuration of the loan timestamp column and the layout of the three published reports.

    Attributes:
        name: the identifier used in the CLI and the manifest.
        time_column: the column of ``loans`` used as the loan's timestamp.
        week_column: the name of the column holding that timestamp's week start (Monday).
        periods: the columns of the period report, in order.
        baseline: the reference period whose metrics are repeated for every week.
        weekly_metrics: the columns of the weekly report.
        summary_metrics: the metrics of the period and baseline reports.
        weekly_output: the output name of the weekly report.
        blank_weekly_zeros: publish weekly zeros as blanks, so that charts show a gap.
        amount_in_cents: derive whole dollars from ``amount_cents`` instead of using ``loan_amount``.
        shows_high_confidence: include ``high_confidence_fraud_indicator`` in the scored table.
        identity_risk: count a loan once for each of its application's latest identity checks.
    """

    name: str
    time_column: str
    week_column: str
    periods: Mapping[str, Period]
    baseline: Period = LAUNCH
    weekly_metrics: tuple[str, ...] = STANDARD_METRICS
    summary_metrics: tuple[str, ...] = STANDARD_METRICS
    weekly_output: str = "Raw Data"
    blank_weekly_zeros: bool = False
    amount_in_cents: bool = False
    shows_high_confidence: bool = True
    identity_risk: bool = False

    @property
    def roles(self) -> Roles:
        """The column roles for this variant's scored loans."""
        return replace(WEIGHTED_BY_COPIES, time=self.time_column)


# Loans by warehouse creation time, compared with everything after the model's first 30 days.
STANDARD = Variant(
    name="standard",
    time_column="created_date",
    week_column="created_week",
    periods={
        "current_values": LAST_30_DAYS,
        "initial_values": AFTER_FIRST_30_DAYS,
        "prev30_values": PREVIOUS_30_DAYS,
    },
    weekly_output="Charts Data",
    blank_weekly_zeros=True,
)

# Loans by processing start time, joined with their identity checks.
PROCESSING = Variant(
    name="processing",
    time_column="loan_processing_start_time",
    week_column="entered_lp_week",
    periods={
        "last30_values": LAST_30_DAYS,
        "overall_values": AFTER_FIRST_30_DAYS,
        "prev30_values": PREVIOUS_30_DAYS,
    },
    identity_risk=True,
)

# Loans as stored in the operational database, compared with the model's first 30 days.
OPERATIONAL = Variant(
    name="operational",
    time_column="created_at",
    week_column="entered_lp_week",
    periods={
        "current_values": replace(LAST_30_DAYS, include_start=False),
        "initial_values": replace(FIRST_30_DAYS, include_start=False),
        "prev30_values": replace(PREVIOUS_30_DAYS, include_start=False),
    },
    baseline=replace(LAUNCH, end=(Anchor.MODEL_START, 30)),
    weekly_metrics=CORE_METRICS,
    summary_metrics=DOLLAR_METRICS,
    amount_in_cents=True,
    shows_high_confidence=False,
)

# For a trial model: compared with its second 30 days, with a baseline that ends on the same date.
TRIAL = replace(
    STANDARD,
    name="trial",
    periods={
        "current_values": LAST_30_DAYS,
        "initial_values": SECOND_30_DAYS,
        "prev30_values": PREVIOUS_30_DAYS,
    },
    baseline=replace(LAUNCH, end=(Anchor.FIRST_SCORED, 60)),
    weekly_metrics=CORE_METRICS,
    summary_metrics=DOLLAR_METRICS,
    identity_risk=True,
)

VARIANTS = {
    variant.name: variant for variant in (STANDARD, PROCESSING, OPERATIONAL, TRIAL)
}
