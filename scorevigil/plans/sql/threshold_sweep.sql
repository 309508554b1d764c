WITH flags AS (
    SELECT *, suspected_fraud AS y, (score_5 > threshold_permille::DOUBLE / 1000)::INT AS p
    FROM (SELECT *, unnest(range(5, 501, 5))::INT AS threshold_permille FROM $scored_rows)
)
SELECT product_type, threshold_permille, sum(p)::BIGINT AS flagged_rows,
       coalesce(avg(y) FILTER (p = 1), 0) AS precision,
       coalesce(avg(p) FILTER (y = 1), 0) AS recall,
       coalesce(2 * sum(y * p) / nullif(sum(y + p), 0), 0) AS f1score,
       avg(p) FILTER (y = 0) AS false_positive_rate,
       coalesce(sum(loan_amount) FILTER (y > p), 0)::DOUBLE AS fraudmissed_dollar
FROM flags
GROUP BY ALL
