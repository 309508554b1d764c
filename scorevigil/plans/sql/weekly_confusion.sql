SELECT created_week, count(*) AS row_count,
       count(*) FILTER (suspected_fraud = 1 AND prediction = 1) AS true_positives,
       count(*) FILTER (suspected_fraud = 0 AND prediction = 1) AS false_positives,
       count(*) FILTER (suspected_fraud = 1 AND prediction = 0) AS false_negatives,
       count(*) FILTER (suspected_fraud = 0 AND prediction = 0) AS true_negatives,
       coalesce(sum(loan_amount), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(loan_amount) FILTER (suspected_fraud = 1), 0)::DECIMAL(28, 2) AS fraud_amount,
       fraud_amount::DOUBLE / nullif(total_amount, 0)::DOUBLE AS fraudrate_dollar,
       false_negatives / row_count AS fraudmissed_rate
FROM $scored_rows
GROUP BY created_week
