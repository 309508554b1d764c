SELECT loan_id,
       CASE WHEN earlier.loan_id IS NULL THEN 'inserted'
            WHEN later.loan_id IS NULL THEN 'deleted'
            WHEN earlier.score_5 != later.score_5
              OR earlier.suspected_fraud != later.suspected_fraud
              OR earlier.high_confidence_fraud_indicator != later.high_confidence_fraud_indicator
              OR earlier.copies != later.copies THEN 'updated'
            ELSE 'unchanged'
       END AS outcome,
       later.score_5, later.suspected_fraud, later.high_confidence_fraud_indicator, later.copies
FROM $earlier_scored_loans earlier
FULL JOIN $scored_loans later USING (loan_id)
