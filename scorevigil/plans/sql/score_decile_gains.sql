WITH deciles AS (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY score_5 DESC) - 1) // count(*) OVER ())::INT AS decile FROM $scored_rows
), counts AS (
    SELECT decile, count(*) AS row_count, sum(suspected_fraud)::BIGINT AS fraud_rows,
           min(score_5) AS min_score, max(score_5) AS max_score
    FROM deciles
    GROUP BY decile
)
SELECT *, fraud_rows / row_count / nullif(sum(fraud_rows) OVER () / sum(row_count) OVER (), 0) AS lift,
       sum(fraud_rows) OVER (ORDER BY decile) / nullif(sum(fraud_rows) OVER (), 0) AS cumulative_recall
FROM counts
