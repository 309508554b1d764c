WITH cases AS (
    SELECT *, unnest(range(copies)), struct_pack(created_week, is_now) AS g
    FROM (SELECT *, FALSE AS is_now FROM $earlier_scored_loans UNION ALL SELECT *, TRUE FROM $scored_loans)
), weeks AS (
    SELECT *, round(row_count * fraud_rate)::BIGINT AS frauds FROM $group_metrics
)
SELECT created_week,
       earlier.row_count AS rows_before, coalesce(later.row_count, 0) AS rows_now,
       earlier.frauds AS fraud_before, coalesce(later.frauds, 0) AS fraud_now,
       earlier.precision AS precision_before, later.precision AS precision_now,
       earlier.recall AS recall_before, later.recall AS recall_now,
       earlier.auc_roc AS auc_roc_before, later.auc_roc AS auc_roc_now
FROM (FROM weeks WHERE NOT is_now) earlier
LEFT JOIN (FROM weeks WHERE is_now) later USING (created_week)
