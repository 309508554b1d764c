-- Each metric as the weekly, period and baseline reports spell it, and the sets of metrics it belongs to.
FROM (VALUES
    ('precision', 'precision', 'precision_baseline', TRUE, TRUE),
    ('recall', 'recall', 'recall_baseline', TRUE, TRUE),
    ('f1score', 'f1score', 'f1_baseline', TRUE, TRUE),
    ('auc_pr', 'auc_pr', 'aucpr_baseline', TRUE, TRUE),
    ('auc_roc', 'auc_roc', 'aucroc_baseline', TRUE, TRUE),
    ('fraud_rate', 'fraudrate', 'fraudrate_baseline', TRUE, TRUE),
    ('avg_score', 'avg_score', 'avgscore_baseline', TRUE, TRUE),
    ('false_positive_rate', 'falsepositive_rate', 'falsepositive_rate_baseline', TRUE, FALSE),
    ('fraudrate_dollar', 'fraudrate_dollar', 'fraudrate_dollar_baseline', FALSE, TRUE),
    ('fraudmissed_dollar', 'fraudmissed_dollar', 'fraudmissed_dollar_baseline', TRUE, TRUE),
    ('fraudmissed_dollar_rate', 'fraudmissed_dollar_rate', 'fraudmissed_dollar_rate_baseline', TRUE, FALSE)
) AS names (name, metric, baseline_column, in_standard_set, in_dollar_set)
