WITH RECURSIVE scored AS $scored_loans,
launch AS (FROM scored WHERE t < DATE '2018-11-14'),
recent AS (FROM scored WHERE t >= DATE '2019-12-16' AND t < DATE '2020-01-15'),
raked (step, loan_id, categories, targets, weight) AS (
    SELECT 0, loan_id, [product_type, payment_method, state],
           [(SELECT count(*) FROM launch WHERE launch.product_type IS NOT DISTINCT FROM recent.product_type),
            (SELECT count(*) FROM launch WHERE launch.payment_method IS NOT DISTINCT FROM recent.payment_method),
            (SELECT count(*) FROM launch WHERE launch.state IS NOT DISTINCT FROM recent.state)],
           1::DOUBLE
    FROM recent
    UNION ALL
    SELECT step + 1, loan_id, categories, targets,
           weight * targets[step % 3 + 1] / sum(weight) OVER (PARTITION BY categories[step % 3 + 1])
    FROM raked
    WHERE step < 60 AND weight > 0
), weighted AS (
    SELECT 'baseline' AS kind, 1::DOUBLE AS w, suspected_fraud AS y, prediction AS p, score_5 FROM launch
    UNION ALL
    SELECT 'current', 1, suspected_fraud, prediction, score_5 FROM recent
    UNION ALL
    SELECT 'adjusted', weight, suspected_fraud, prediction, score_5
    FROM recent JOIN raked USING (loan_id) WHERE step = 60 AND weight > 0
), figures AS (
    SELECT kind,
           coalesce(sum(w * y * p) / nullif(sum(w * p), 0), 0) AS precision,
           coalesce(sum(w * y * p) / nullif(sum(w * y), 0), 0) AS recall,
           sum(w * (1 - y) * p) / nullif(sum(w * (1 - y)), 0) AS false_positive_rate,
           sum(w * y) / sum(w) AS fraud_rate,
           sum(w * score_5) / sum(w) AS avg_score
    FROM weighted
    GROUP BY kind
)
SELECT metric,
       max(value) FILTER (kind = 'baseline') AS baseline_value,
       max(value) FILTER (kind = 'current') AS current_value,
       max(value) FILTER (kind = 'adjusted') AS adjusted_value
FROM (SELECT unnest(['precision', 'recall', 'false_positive_rate', 'fraud_rate', 'avg_score']) AS metric)
LEFT JOIN (FROM figures UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (kind))))) USING (metric)
GROUP BY metric
