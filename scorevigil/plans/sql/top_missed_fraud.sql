SELECT created_week,
       (row_number() OVER (PARTITION BY created_week ORDER BY loan_amount DESC, loan_id))::INT AS amount_rank,
       loan_id, customer_id, loan_amount, score_5, issued
FROM $scored_loans
WHERE suspected_fraud = 1 AND prediction = 0 AND loan_amount IS NOT NULL
QUALIFY amount_rank <= 10
