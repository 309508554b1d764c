-- A loan's doubled wins are the loans of the other class that it beats, counted with and without ties.
WITH wins AS (
    SELECT product_type, suspected_fraud AS y,
           IF(y = 1, 2 * sum(1 - y) OVER (PARTITION BY product_type ORDER BY score_4)
                       - sum(1 - y) OVER (PARTITION BY product_type, score_4),
                     2 * sum(y) OVER (PARTITION BY product_type ORDER BY score_4 DESC)
                       - sum(y) OVER (PARTITION BY product_type, score_4)) AS wins_4,
           IF(y = 1, 2 * sum(1 - y) OVER (PARTITION BY product_type ORDER BY score_5)
                       - sum(1 - y) OVER (PARTITION BY product_type, score_5),
                     2 * sum(y) OVER (PARTITION BY product_type ORDER BY score_5 DESC)
                       - sum(y) OVER (PARTITION BY product_type, score_5)) AS wins_5,
           2 * (count(*) OVER (PARTITION BY product_type) - count(*) OVER (PARTITION BY product_type, y)) AS games
    FROM $scored_loans
    WHERE score_4 IS NOT NULL
)
SELECT product_type, count(*) FILTER (y = 1) AS fraud_loans, count(*) FILTER (y = 0) AS clean_loans,
       avg(wins_4 / games) FILTER (y = 1) AS auc_4,
       avg(wins_5 / games) FILTER (y = 1) AS auc_5,
       sqrt(var_samp((wins_5 - wins_4) / games) FILTER (y = 1) / fraud_loans
            + var_samp((wins_5 - wins_4) / games) FILTER (y = 0) / clean_loans) AS standard_error,
       (auc_5 - auc_4) / nullif(standard_error, 0) AS z_score
FROM wins
WHERE games >= 4
GROUP BY product_type
HAVING fraud_loans >= 2 AND clean_loans >= 2
