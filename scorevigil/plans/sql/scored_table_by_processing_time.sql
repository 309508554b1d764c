SELECT loan_id, loan_processing_start_time, created_week AS entered_lp_week, status, issued,
       high_confidence_fraud_indicator, suspected_fraud, score_5_old, score_5_new, score_5, state, payment_method,
       loan_amount, product_type, COLUMNS('^risk_summary_identity_'), prediction
FROM $processing_rows
