"""Reports on scoring decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, STANDARD_METRICS, WEIGHTED_BY_COPIES, Settings
from scorevigil.functions.scores import predict_label
from scorevigil.functions.sql import named_columns
from scorevigil.functions.times import bucket_start, start_of_day
from scorevigil.operators.decisions import (
    APPLICATION_ID,
    DECISION_COLUMNS,
    get_first_and_latest_decisions,
    get_latest_decision_candidates,
    decision_join_condition,
    count_qualifying_decisions,
    filter_since_model_start,
)
from scorevigil.operators.documents import flatten_scores, parse_model_scores
from scorevigil.operators.joins import skew_safe_join
from scorevigil.operators.metrics import evaluate, with_prediction
from scorevigil.operators.running import range_partition_rows
from scorevigil.plans.scoring import (
    COPIES,
    EXTRA_SOURCE_COLUMNS,
    LABEL,
    aggregate_customer_attributes,
    required_loan_columns,
    get_monitored_loans,
)
from scorevigil.sources.tables import Source, open_tables
from scorevigil.storage import snapshot


def decision_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the score documents to one row per distinct decision and model, for all model keys present.

    Documents are parsed before deduplication so that only narrow rows are shuffled.
    """
    scores_df = flatten_scores(
        open_tables(spark, source).read("fraud_decisions", *DECISION_COLUMNS)
    )
    return scores_df.selectExpr(
        "id AS decision_id", "model_key", APPLICATION_ID, "created_at", "score"
    ).distinct()


def scored_decisions(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    previous_model: bool = False,
) -> DataFrame:
    """Return deduplicated decisions, replacing each score document with the scores from ``parse_model_scores``.

    Records with the same id are exact duplicates. Documents are parsed first to avoid shuffling them.
    """
    raw_decisions_df = open_tables(spark, source).read(
        "fraud_decisions", *DECISION_COLUMNS
    )
    return parse_model_scores(raw_decisions_df, settings, previous_model).distinct()


def latest_decisions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each loan since the model start with its qualifying decision count and latest decision's scores.

    Unlike the scored table, this keeps loans with no matching application, customer or decision.
    """
    source_dfs = open_tables(spark, source).read_all(
        {
            "loans": ["id", APPLICATION_ID, "created_date"],
            "fraud_decisions": DECISION_COLUMNS,
        }
    )
    monitored_df = source_dfs["loans"].filter(
        f"created_date > {start_of_day(settings.model_start)}"
    )
    loans_df = snapshot(monitored_df.withColumnRenamed("id", "loan_id"))
    decisions_df = filter_since_model_start(source_dfs["fraud_decisions"], settings)
    candidates_df = parse_model_scores(
        get_latest_decision_candidates(decisions_df, settings.loan_zone),
        settings,
        previous_model=True,
    )
    counts_df = count_qualifying_decisions(
        loans_df, decisions_df, "created_date", settings.loan_zone
    )
    loan_decisions_df = skew_safe_join(
        loans_df,
        candidates_df,
        APPLICATION_ID,
        "left",
        decision_join_condition("created_date"),
    )
    return loan_decisions_df.join(
        counts_df, [APPLICATION_ID, "created_date"], "left"
    ).selectExpr(
        "loan_id",
        "coalesce(decision_count, 0) AS decision_count",
        "decision_id",
        "decided_at_local",
        "score_4",
        "nanvl(score_5_old, NULL) AS score_5_old",
        "nanvl(score_5_new, NULL) AS score_5_new",
    )


def first_decision_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare weekly metrics using each loan's first decision (the one the lender acted on) and its latest.

    ``decision_used`` is "first" or "newest". A loan is excluded from a group if that decision has no usable score, so it
    may appear in only one. ``shared_rows`` counts the rows in both groups, and ``changed_verdicts`` counts the shared
    rows whose two predictions differ. All metrics include duplicate rows. Each document is parsed once.
    """
    source_dfs = open_tables(spark, source).read_all(
        {
            "loans": required_loan_columns(),
            "customer_applications": ["id"],
            "customers": ["id"],
        },
        {"fraud_decisions": DECISION_COLUMNS},
        EXTRA_SOURCE_COLUMNS[LABEL],
        EXTRA_SOURCE_COLUMNS[COPIES],
    )
    loans_df = get_monitored_loans(source_dfs["loans"], settings)
    scores_df = parse_model_scores(
        filter_since_model_start(source_dfs["fraud_decisions"], settings), settings
    )
    first_and_latest_df = get_first_and_latest_decisions(
        loans_df, scores_df, "created_date", settings.loan_zone, "score_5"
    )
    matched_df = first_and_latest_df.join(
        source_dfs["customer_applications"].toDF(APPLICATION_ID), APPLICATION_ID
    )
    loan_decisions_df = loans_df.join(matched_df, [APPLICATION_ID, "created_date"])
    first_prediction, latest_prediction = (
        predict_label(f"{decision}.score_5", settings.threshold)
        for decision in ("first", "newest")
    )
    unpivoted_df = skew_safe_join(
        loan_decisions_df,
        aggregate_customer_attributes(source_dfs, LABEL, COPIES),
        "customer_id",
    ).selectExpr(
        "*",
        f"INT({first_prediction} != {latest_prediction}) AS changed",
        "stack(2, 'first', first.score_5, 'newest', newest.score_5) AS (decision_used, score_5)",
    )
    sum_exprs = {
        "shared_rows": f"IF(changed IS NULL, 0, {COPIES})",
        "changed_verdicts": f"coalesce(changed, 0) * {COPIES}",
    }
    predictions_df = with_prediction(unpivoted_df, "score_5", settings.threshold)
    metrics = ["row_count", *STANDARD_METRICS, *sum_exprs]
    return evaluate(
        predictions_df,
        ["created_week", "decision_used"],
        metrics,
        WEIGHTED_BY_COPIES,
        sum_exprs,
    )


def score_key_rollout(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count decisions per week with the old score key, the new key, both or neither, and compare the two scores."""
    decisions_df = scored_decisions(spark, source, settings).filter(
        "created_at IS NOT NULL"
    )
    scores_df = decisions_df.selectExpr(
        f"{bucket_start('created_at', 'week')} AS decision_week",
        "nanvl(score_5_old, NULL) AS old",
        "nanvl(score_5_new, NULL) AS new",
    )
    return scores_df.groupBy("decision_week").agg(
        *named_columns(
            old_only="count_if(old IS NOT NULL AND new IS NULL)",
            new_only="count_if(old IS NULL AND new IS NOT NULL)",
            both_keys="count_if(old IS NOT NULL AND new IS NOT NULL)",
            neither_key="count_if(old IS NULL AND new IS NULL)",
            mean_gap="avg(abs(old - new))",
            verdict_differs=f"count_if({predict_label('old', settings.threshold)} != {predict_label('new', settings.threshold)})",
        )
    )


def rescoring_flips(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the number of prediction flips and the largest consecutive score change for each rescored application.

    Decisions can be heavily skewed by application, so each history is first aggregated per range partition.
    The partial results are then merged with the same aggregation.
    """
    scored_df = scored_decisions(spark, source, settings).select(
        APPLICATION_ID, "created_at", "id", "score_5"
    )
    initial_run_cols = named_columns(
        decision_count="1",
        first_score="score_5",
        last_score="score_5",
        flips="0",
        largest_jump="0D",
    )
    runs_df = range_partition_rows(
        scored_df.dropna(), APPLICATION_ID, "created_at", "id"
    ).select("*", *initial_run_cols)
    partial_aggs_df = _merge_consecutive_runs(
        runs_df, [APPLICATION_ID, "slice"], "created_at, id", settings.threshold
    )
    return _merge_consecutive_runs(
        partial_aggs_df, [APPLICATION_ID], "slice", settings.threshold
    ).filter("decision_count >= 2")


def _merge_consecutive_runs(
    runs_df: DataFrame, keys: list[str], order_by: str, threshold: float
) -> DataFrame:
    """Merge consecutive decision runs into one row per group, including flips and score changes at run boundaries."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    lagged_df = runs_df.selectExpr(
        "*",
        f"lag(last_score) {window} AS previous",
        f"row_number() {window} AS position",
    )
    return lagged_df.groupBy(*keys).agg(
        *named_columns(
            decision_count="sum(decision_count)",
            first_score="min_by(first_score, position)",
            last_score="max_by(last_score, position)",
            flips=f"sum(flips) + count_if({predict_label('previous', threshold)} != {predict_label('first_score', threshold)})",
            largest_jump="max(greatest(largest_jump, abs(first_score - previous)))",
        )
    )
