-- The scored loans from only the rows that were known before December 2019.
WITH loans AS (FROM main.loans WHERE created_date < DATE '2019-12-01'),
fraud_decisions AS (FROM main.fraud_decisions WHERE loaded_at < DATE '2019-12-01'),
customer_fraud_reasons AS (FROM main.customer_fraud_reasons WHERE created_at < DATE '2019-12-01'),
confirmed_fraud_logs AS (FROM main.confirmed_fraud_logs WHERE created_at < DATE '2019-12-01')
FROM $scored_loans
