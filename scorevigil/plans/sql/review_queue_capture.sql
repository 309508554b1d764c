WITH queue AS (
    SELECT t::DATE AS created_day, suspected_fraud = 1 AS fraud, loan_amount,
           row_number() OVER (PARTITION BY t::DATE ORDER BY score_5 DESC, loan_id)
               <= ceil(count(*) OVER (PARTITION BY t::DATE) / 20) AS checked
    FROM $scored_loans
)
SELECT created_day, count(*) AS loan_count, count(*) FILTER (checked) AS reviewed_loans,
       count(*) FILTER (fraud) AS fraud_loans, count(*) FILTER (fraud AND checked) AS caught_loans,
       coalesce(sum(loan_amount) FILTER (fraud AND checked), 0)::DECIMAL(28, 2) AS caught_amount,
       coalesce(sum(loan_amount) FILTER (fraud AND NOT checked), 0)::DECIMAL(28, 2) AS missed_amount
FROM queue
GROUP BY created_day
