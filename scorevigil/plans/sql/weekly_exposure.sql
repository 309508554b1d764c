WITH scored AS (SELECT *, suspected_fraud = 1 AND prediction = 0 AS missed FROM $scored_table),
by_state AS (SELECT *, count(*) FILTER (missed) OVER (PARTITION BY created_week, state) AS state_misses FROM scored)
SELECT created_week, avg(issued) AS issued_share, median(loan_amount::DOUBLE) AS median_amount,
       (max(loan_amount) FILTER (missed))::DOUBLE AS largest_missed_amount,
       max(state_misses) / nullif(count(*) FILTER (missed), 0) AS top_state_missed_share
FROM by_state
GROUP BY created_week
