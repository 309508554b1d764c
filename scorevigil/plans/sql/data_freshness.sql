WITH spans (source_name, row_count, dated_rows, earliest, latest) AS (
    SELECT 'scored_table', count(*), count(t), min(t), max(t) FROM $scored_rows
    UNION ALL
    SELECT 'loans', count(*), count(created_date), min(created_date), max(created_date) FROM loans
    UNION ALL
    SELECT 'fraud_decisions', count(*), count(created_at), min(created_at), max(created_at) FROM fraud_decisions
    UNION ALL
    SELECT 'customer_fraud_reasons', count(*), count(created_at), min(created_at), max(created_at)
    FROM customer_fraud_reasons
    UNION ALL
    SELECT 'confirmed_fraud_logs', count(*), count(created_at), min(created_at), max(created_at)
    FROM confirmed_fraud_logs
)
SELECT source_name, row_count, row_count - dated_rows AS undated_rows, earliest, latest,
       (DATE '2020-01-15' - latest::DATE)::INT AS days_behind
FROM spans
