SELECT loan_id, score_5, prediction, string_agg(DISTINCT name, ',' ORDER BY name) AS fraud_reason,
       count(DISTINCT name)::INT AS name_count, first_reason_at
FROM $scored_loans
JOIN customer_fraud_reasons USING (customer_id)
LEFT JOIN fraud_reason_types ON id = customer_fraud_reason_type_id
GROUP BY ALL
