-- Every metric for the groups of `cases`: scored rows with their group's keys in the struct `g`.
-- ROC AUC is the Mann-Whitney statistic, from the sum of the fraud rows' midranks.
WITH ranked AS (
    SELECT g, suspected_fraud AS y, prediction AS p, score_5 AS s, coalesce(loan_amount, 0) AS a,
           avg(y) OVER (PARTITION BY g ORDER BY s DESC) AS fraud_share_from_here,
           (rank() OVER upwards + count(*) OVER upwards) / 2 AS midrank
    FROM cases
    WINDOW upwards AS (PARTITION BY g ORDER BY s)
)
SELECT g.*, * EXCLUDE (g)
FROM (
    SELECT g, count(*) AS row_count,
           coalesce(avg(y) FILTER (p = 1), 0) AS precision,
           coalesce(avg(p) FILTER (y = 1), 0) AS recall,
           coalesce(2 * sum(y * p) / nullif(sum(y + p), 0), 0) AS f1score,
           avg(fraud_share_from_here) FILTER (y = 1) AS auc_pr,
           (sum(y * midrank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc_roc,
           avg(y) AS fraud_rate,
           avg(s) AS avg_score,
           avg(p) FILTER (y = 0) AS false_positive_rate,
           sum(IF(y > p, a, 0))::DOUBLE AS fraudmissed_dollar,
           100 * fraudmissed_dollar / nullif(sum(IF(y = 1, a, 0)), 0)::DOUBLE AS fraudmissed_dollar_rate,
           sum(IF(y = 1, a, 0))::DOUBLE / nullif(sum(a), 0)::DOUBLE AS fraudrate_dollar
    FROM ranked
    GROUP BY g
)
