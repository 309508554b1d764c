WITH winners AS (
    SELECT record.*
    FROM $load_extracts record
    JOIN loan_extracts USING (id)
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY record.loan_id ORDER BY extracted_at DESC, id DESC) = 1
)
SELECT loan_id, winners.created_date, winners.status, winners.loan_amount, winners.id AS extract_id,
       CASE WHEN loans.id IS NULL THEN 'inserted'
            WHEN winners.created_date IS DISTINCT FROM loans.created_date
              OR winners.status IS DISTINCT FROM loans.status
              OR winners.loan_amount IS DISTINCT FROM loans.loan_amount THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM winners
LEFT JOIN loans ON loans.id = loan_id
UNION ALL
SELECT id, created_date, status, loan_amount, NULL, 'unchanged' FROM loans WHERE id NOT IN (SELECT loan_id FROM winners)
