WITH months AS (
    SELECT created_month,
           count(*) FILTER (s = 1 AND h = 1) AS both_labels, count(*) FILTER (s > h) AS suspected_only,
           count(*) FILTER (s < h) AS high_confidence_only, count(*) FILTER (s = 0 AND h = 0) AS neither_label,
           avg((s = h)::INT) AS observed, avg(s) * avg(h) + (1 - avg(s)) * (1 - avg(h)) AS expected
    FROM (SELECT created_month, suspected_fraud AS s, high_confidence_fraud_indicator AS h FROM $scored_loans)
    GROUP BY created_month
)
SELECT * EXCLUDE (observed, expected), (observed - expected) / nullif(1 - expected, 0) AS kappa FROM months
