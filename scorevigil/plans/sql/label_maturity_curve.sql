WITH aged AS (
    SELECT *, t + to_days(horizon_days) AS deadline, coalesce(first_reason_at <= deadline, FALSE)::INT AS known
    FROM (SELECT *, unnest([7, 14, 30, 64, 90, 180]) AS horizon_days FROM $scored_loans)
)
SELECT created_month, horizon_days, count(*) AS loan_count, sum(known)::BIGINT AS known_fraud,
       avg(known) AS fraud_rate, coalesce(avg(known) FILTER (prediction = 1), 0) AS precision
FROM aged
WHERE deadline <= TIMESTAMP '2020-01-15'
GROUP BY ALL
