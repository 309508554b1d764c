WITH kinds AS (
    SELECT DISTINCT loan_id, created_month, prediction, loan_amount, name AS reason_name
    FROM $scored_loans
    JOIN customer_fraud_reasons USING (customer_id)
    LEFT JOIN fraud_reason_types ON id = customer_fraud_reason_type_id
)
SELECT created_month, reason_name, count(*) AS fraud_loans, sum(prediction)::BIGINT AS caught_loans,
       caught_loans / fraud_loans AS recall,
       coalesce(sum(loan_amount) FILTER (prediction = 0), 0)::DECIMAL(28, 2) AS missed_amount
FROM kinds
GROUP BY created_month, reason_name
