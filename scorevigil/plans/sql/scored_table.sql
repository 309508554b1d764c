SELECT loan_id, created_date, created_week, status, issued, high_confidence_fraud_indicator, suspected_fraud,
       score_5_old, score_5_new, score_5, state, payment_method, loan_amount, product_type, prediction
FROM $scored_rows
