WITH cases AS (
    SELECT *, struct_pack(created_month, blind) AS g
    FROM (SELECT *, unnest([FALSE, TRUE]) AS blind FROM $scored_loans)
    JOIN (SELECT loan_id, decided_at_local FROM $latest_decisions) USING (loan_id)
    WHERE NOT blind OR first_reason_at IS NULL OR decided_at_local < first_reason_at
), months AS $group_metrics
SELECT created_month, whole.row_count AS loans_all, coalesce(part.row_count, 0) AS loans_blind,
       whole.recall AS recall_all, part.recall AS recall_blind,
       whole.auc_roc AS auc_roc_all, part.auc_roc AS auc_roc_blind
FROM (FROM months WHERE NOT blind) whole
LEFT JOIN (FROM months WHERE blind) part USING (created_month)
