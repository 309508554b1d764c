WITH cases AS (
    SELECT *, {'tier': CASE 1 WHEN risk_summary_identity_high THEN 'high'
                              WHEN risk_summary_identity_medium THEN 'medium'
                              WHEN risk_summary_identity_low THEN 'low'
                              ELSE 'none' END} AS g
    FROM $processing_rows
)
FROM $group_metrics
