WITH weekly AS (
    FROM $weekly_report UNPIVOT (value FOR metric IN (precision, recall, f1score, auc_pr, auc_roc))
), low AS (
    SELECT metric, created_week, value, baseline_value,
           lag(created_week) OVER (PARTITION BY metric ORDER BY created_week) IS DISTINCT FROM created_week - 7 AS opens
    FROM weekly
    JOIN $baseline_delta USING (metric)
    WHERE value < baseline_value
)
SELECT metric, min(created_week) AS first_week, max(created_week) AS last_week, count(*)::INT AS week_count,
       min(value) AS worst_value, baseline_value
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY metric ORDER BY created_week) AS streak FROM low)
GROUP BY metric, streak, baseline_value
HAVING count(*) >= 3
