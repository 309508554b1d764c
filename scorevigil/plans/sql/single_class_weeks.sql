SELECT created_week, any_value(suspected_fraud) AS only_label, count(*) AS row_count
FROM $scored_rows
GROUP BY created_week
HAVING count(DISTINCT suspected_fraud) = 1
