WITH candidates AS (
    SELECT created_month, score_5, unnest([1, 5, 10]) AS budget_percent,
           sum(suspected_fraud) OVER downwards AS caught, sum(1 - suspected_fraud) OVER downwards AS alarms,
           sum(suspected_fraud) OVER cohort AS frauds, sum(1 - suspected_fraud) OVER cohort AS cleans
    FROM $scored_rows
    WINDOW cohort AS (PARTITION BY created_month), downwards AS (PARTITION BY created_month ORDER BY score_5 DESC)
)
SELECT created_month, budget_percent,
       min(score_5) FILTER (affordable) AS cutoff,
       coalesce(arg_min(caught / frauds, score_5) FILTER (affordable), 0) AS recall,
       coalesce(arg_min(alarms / cleans, score_5) FILTER (affordable), 0) AS false_positive_rate
FROM (SELECT *, 100 * alarms <= budget_percent * cleans AS affordable FROM candidates)
WHERE frauds > 0 AND cleans > 0
GROUP BY ALL
