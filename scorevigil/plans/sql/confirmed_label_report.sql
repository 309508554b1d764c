WITH cases AS (
    SELECT * REPLACE (high_confidence_fraud_indicator AS suspected_fraud), struct_pack(created_week) AS g
    FROM $scored_rows
)
SELECT * EXCLUDE (row_count) FROM $group_metrics
