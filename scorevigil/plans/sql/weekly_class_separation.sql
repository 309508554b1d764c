WITH shares AS (
    SELECT created_week, suspected_fraud AS y, score_5,
           sum(y) OVER upwards / nullif(sum(y) OVER week, 0) AS fraud_share,
           sum(1 - y) OVER upwards / nullif(sum(1 - y) OVER week, 0) AS clean_share
    FROM $scored_rows
    WINDOW week AS (PARTITION BY created_week), upwards AS (PARTITION BY created_week ORDER BY score_5)
)
SELECT created_week, max(abs(fraud_share - clean_share)) AS separation,
       median(score_5) FILTER (y = 1) AS median_fraud_score,
       median(score_5) FILTER (y = 0) AS median_clean_score
FROM shares
GROUP BY created_week
