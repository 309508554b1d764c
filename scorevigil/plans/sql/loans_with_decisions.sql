-- Every loan since the model start with its newest qualifying decision, and counts over all qualifying ones.
SELECT loans.id AS loan_id, loans.customer_application_id, customer_id, created_date,
       decision.* EXCLUDE (customer_application_id),
       count(decision.id) OVER loan AS decision_count, count(usable_score) OVER loan AS usable_count
FROM loans
LEFT JOIN $read_decisions decision
    ON decision.customer_application_id = loans.customer_application_id AND local_at >= created_date
WHERE created_date > TIMESTAMP '2018-09-15'
WINDOW loan AS (PARTITION BY loans.id)
QUALIFY row_number() OVER (PARTITION BY loans.id ORDER BY decision.created_at DESC, decision.id DESC) = 1
