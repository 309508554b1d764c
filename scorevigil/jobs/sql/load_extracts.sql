WITH typed AS (
    SELECT DISTINCT id, loan_id, status, loan_amount AS amount_text,
           IF(regexp_full_match(created_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
              AND created_date >= '0001', TRY_CAST(created_date AS TIMESTAMP), NULL) AS created,
           IF(regexp_full_match(loan_amount, '-?\d{1,16}(\.\d\d?)?'), TRY_CAST(loan_amount AS DECIMAL(18, 2)), NULL)
               AS amount
    FROM loan_extracts
)
SELECT id, loan_id, created AS created_date, date_trunc('week', created)::DATE AS created_week, status,
       amount AS loan_amount,
       CASE WHEN loan_id IS NULL THEN 'no_loan_id'
            WHEN created IS NULL THEN 'bad_created_date'
            WHEN amount IS NULL AND amount_text IS NOT NULL THEN 'bad_loan_amount'
       END AS reject_reason
FROM typed
