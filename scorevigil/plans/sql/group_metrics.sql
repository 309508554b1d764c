-- The keys, the row count and the ten standard metrics for the groups of `cases`.
SELECT * EXCLUDE (fraudrate_dollar) FROM $all_group_metrics
