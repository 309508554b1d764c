WITH scored AS (
    SELECT *, count(*) OVER (PARTITION BY created_week, prediction, state)
              / count(*) OVER (PARTITION BY created_week, prediction) AS state_share
    FROM $scored_table
)
SELECT created_week, count(*) AS row_count,
       IF(count(DISTINCT suspected_fraud) > 1 AND count(DISTINCT prediction) > 1, corr(suspected_fraud, prediction), 0)
           AS matthews,
       IF(count(DISTINCT loan_amount) > 1 AND count(DISTINCT score_5) FILTER (loan_amount NOTNULL) > 1,
          corr(score_5, loan_amount), NULL) AS score_amount_correlation,
       -avg(ln(state_share)) FILTER (prediction = 1) AS flagged_state_entropy
FROM scored
GROUP BY created_week
