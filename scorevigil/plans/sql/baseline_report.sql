WITH scored AS $scored_rows,
cases AS (SELECT *, {'period': 'launch'} AS g FROM scored WHERE t < DATE '2018-11-14')
SELECT created_week, precision AS precision_baseline, recall AS recall_baseline, f1score AS f1_baseline,
       auc_pr AS aucpr_baseline, auc_roc AS aucroc_baseline, fraud_rate AS fraudrate_baseline,
       avg_score AS avgscore_baseline, false_positive_rate AS falsepositive_rate_baseline,
       fraudmissed_dollar AS fraudmissed_dollar_baseline, fraudmissed_dollar_rate AS fraudmissed_dollar_rate_baseline
FROM (SELECT DISTINCT created_week FROM scored)
LEFT JOIN $group_metrics ON TRUE
