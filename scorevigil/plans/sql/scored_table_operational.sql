SELECT loan_id, created_at, created_week AS entered_lp_week, status, issued, suspected_fraud,
       score_5_old, score_5_new, score_5, state, payment_method, loan_amount, product_type, prediction
FROM $operational_rows
