SELECT created_week, count(*) FILTER (suspected_fraud = 1) AS fraud_rows,
       count(*) FILTER (suspected_fraud = 0) AS clean_rows, count(DISTINCT suspected_fraud)::INT AS label_count
FROM $scored_rows
GROUP BY created_week
