WITH decisions AS (
    SELECT decision.* FROM fraud_decisions JOIN $read_decisions decision USING (id)
), counts AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER ((customer_application_id IN (SELECT id FROM customer_applications)) IS NOT TRUE)
               AS loan_without_application,
           count(*) FILTER ((customer_id IN (SELECT id FROM customers)) IS NOT TRUE) AS loan_without_customer,
           count(*) - count(created_date) AS loan_undated,
           count(*) FILTER (loan_amount::DECIMAL(30, 2) * 100 != amount_cents) AS amount_mismatch
    FROM loans
    UNION ALL BY NAME
    SELECT count(*) AS checked_rows,
           count(*) - count(DISTINCT id) AS decision_repeated,
           count(*) FILTER ((customer_application_id IN (SELECT id FROM customer_applications)) IS NOT TRUE)
               AS decision_without_application,
           count(*) - count(created_at) AS decision_undated,
           count(*) FILTER (NOT readable) AS document_unreadable,
           count(*) FILTER (score_5 NOT BETWEEN 0 AND 1) AS score_out_of_range
    FROM decisions
    UNION ALL BY NAME
    SELECT count(*) AS checked_rows,
           count(*) FILTER ((customer_id IN (SELECT id FROM customers)) IS NOT TRUE) AS reason_without_customer
    FROM customer_fraud_reasons
    UNION ALL BY NAME
    SELECT count(*) AS checked_rows, count(customer_id) - count(DISTINCT customer_id) AS extra_log
    FROM confirmed_fraud_logs
    UNION ALL BY NAME
    SELECT count(*) AS checked_rows,
           count(customer_application_id) FILTER (row_num_recent = 1)
               - count(DISTINCT customer_application_id) FILTER (row_num_recent = 1) AS extra_newest_risk
    FROM identity_risk
)
SELECT check_name, checked_rows, failed_rows
FROM counts UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (checked_rows))))
