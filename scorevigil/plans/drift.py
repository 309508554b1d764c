"""Score and population drift relative to the launch baseline. These reports do not require labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, LAUNCH, Settings
from scorevigil.functions.scores import count_edges_below
from scorevigil.functions.sql import literal, named_columns
from scorevigil.operators.joins import null_safe_join
from scorevigil.operators.periods import with_time_bucket
from scorevigil.operators.running import running_totals_by_score
from scorevigil.plans.scoring import PARTNER, scored_loans
from scorevigil.sources.tables import Source
from scorevigil.storage import snapshot


def score_stability_weekly(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, bins: int = 10
) -> DataFrame:
    """Compute the weekly population stability index (PSI) over exact launch score quantiles (deciles by default).

    Each bin gets a pseudocount of 0.5 to keep the logarithm finite for empty bins. The PSI is null
    if the launch period has no loans.
    """
    loans_df = snapshot(
        _with_launch_flag(spark, source, settings).select(
            "created_week", "score_5", "at_launch"
        )
    )
    baseline_df = running_totals_by_score(
        loans_df.filter("at_launch = 1"), [], "score_5", {"loans": "1"}
    )
    # Find each bin's upper bound: the score and the cumulative baseline loan count, including that score.
    upper_bounds = baseline_df.selectExpr(
        *(
            f"min(struct(score_5, loans_through)) FILTER (WHERE {bins} * loans_through >= {bin_index} * loans_total)"
            for bin_index in range(1, bins + 1)
        )
    ).first()
    if upper_bounds[-1] is None:
        return loans_df.groupBy("created_week").agg(
            *named_columns(loan_count="count(*)", psi="DOUBLE(NULL)")
        )

    cumulative_counts = [0, *(bound.loans_through for bound in upper_bounds)]
    psi_terms = []
    for bin_index in range(bins):
        expected_share = literal(
            (cumulative_counts[bin_index + 1] - cumulative_counts[bin_index] + 0.5)
            / (cumulative_counts[-1] + bins / 2)
        )
        actual_share = (
            f"((count_if(bin = {bin_index}) + 0.5D) / (count(*) + {literal(bins / 2)}))"
        )
        psi_terms.append(
            f"({actual_share} - {expected_share}) * ln({actual_share} / {expected_share})"
        )
    binned_df = loans_df.selectExpr(
        "created_week",
        f"{count_edges_below('score_5', [bound.score_5 for bound in upper_bounds[:-1]])} AS bin",
    )
    return binned_df.groupBy("created_week").agg(
        *named_columns(loan_count="count(*)", psi=" + ".join(psi_terms))
    )


def score_shift_distance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between monthly and launch scores for each product.

    The CDF difference peaks at, or just below, a score observed in that month. The baseline CDF is
    therefore joined on those scores only, which avoids replicating it for every month.
    """
    loans_df = with_time_bucket(
        _with_launch_flag(spark, source, settings), "created_month", "month"
    )
    loans_df = snapshot(
        loans_df.select("product_type", "created_month", "score_5", "at_launch")
    )
    baseline_df = running_totals_by_score(
        loans_df, ["product_type"], "score_5", {"launch": "at_launch"}
    )
    monthly_df = running_totals_by_score(
        loans_df, ["product_type", "created_month"], "score_5", {"loans": "1"}
    )
    cdf_diff_at_score = (
        "abs(loans_through / loans_total - try_divide(launch_through, launch_total))"
    )
    cdf_diff_below_score = "abs((loans_through - loans) / loans_total - try_divide(launch_through - launch, launch_total))"
    return (
        null_safe_join(monthly_df, baseline_df, ["product_type", "score_5"])
        .groupBy("product_type", "created_month")
        .agg(
            *named_columns(
                loan_count="max(loans_total)",
                baseline_loans="max(launch_total)",
                distance=f"max(greatest({cdf_diff_at_score}, {cdf_diff_below_score}))",
            )
        )
    )


def population_mix_drift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    attributes: Sequence[str] = (PARTNER, "product_type", "state", "payment_method"),
) -> DataFrame:
    """Compute total variation distance from launch and count loans with unseen values, per week and attribute.

    Both distributions sum to 1, so the distance equals the sum of the positive share differences.
    Values absent from a week therefore need no rows.
    """
    counts_df = snapshot(
        _with_launch_flag(spark, source, settings, PARTNER)
        .selectExpr(
            "created_week",
            "at_launch",
            *(f"STRING({name}) AS {name}" for name in attributes),
        )
        .unpivot(
            ["created_week", "at_launch"], list(attributes), "attribute_name", "value"
        )
        .groupBy("created_week", "attribute_name", "value")
        .agg(*named_columns(loans="count(*)", launch_loans="sum(at_launch)"))
    )
    keys = ["created_week", "attribute_name"]
    value_counts_df = counts_df.selectExpr(
        *keys,
        "loans",
        "sum(launch_loans) OVER (PARTITION BY attribute_name, value) AS seen",
    )
    weekly_totals_df = counts_df.groupBy(*keys).agg(
        *named_columns(
            week_size="sum(loans)",
            launch_size="sum(sum(launch_loans)) OVER (PARTITION BY attribute_name)",
        )
    )
    share_increase = (
        "IF(launch_size > 0, greatest(loans / week_size - seen / launch_size, 0), NULL)"
    )
    drift_aggs = named_columns(
        distance=f"sum({share_increase})", unseen_loans="sum(IF(seen = 0, loans, 0))"
    )
    return value_counts_df.join(weekly_totals_df, keys).groupBy(*keys).agg(*drift_aggs)


def _with_launch_flag(
    spark: SparkSession, source: Source, settings: Settings, *extra_cols: str
) -> DataFrame:
    in_launch_period = LAUNCH.dates(settings).holds("created_date")
    return scored_loans(spark, source, settings, *extra_cols).selectExpr(
        "*", f"INT({in_launch_period}) AS at_launch"
    )
