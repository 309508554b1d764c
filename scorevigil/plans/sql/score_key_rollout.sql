WITH scores AS (
    SELECT *, isfinite(score_5_old) IS TRUE AS has_old, isfinite(score_5_new) IS TRUE AS has_new FROM $read_decisions
)
SELECT date_trunc('week', created_at)::DATE AS decision_week,
       count(*) FILTER (has_old AND NOT has_new) AS old_only, count(*) FILTER (has_new AND NOT has_old) AS new_only,
       count(*) FILTER (has_old AND has_new) AS both_keys, count(*) FILTER (NOT has_old AND NOT has_new) AS neither_key,
       avg(abs(score_5_old - score_5_new)) FILTER (has_old AND has_new) AS mean_gap,
       count(*) FILTER (has_old AND has_new AND (score_5_old > 0.05::DOUBLE) != (score_5_new > 0.05::DOUBLE))
           AS verdict_differs
FROM scores
WHERE created_at IS NOT NULL
GROUP BY ALL
