WITH scored AS $scored_rows,
history AS (
    SELECT months.created_month, score_5 AS cutoff, coalesce(first_reason_at < months.created_month, FALSE)::INT AS known
    FROM (SELECT DISTINCT created_month FROM scored) months
    JOIN scored ON t < months.created_month - INTERVAL 2 MONTH
), candidates AS (
    SELECT created_month, cutoff, count(*) OVER whole AS history_rows,
           2 * sum(known) OVER flagged / (sum(known) OVER whole + count(*) OVER flagged) AS f1
    FROM history
    WINDOW whole AS (PARTITION BY created_month), flagged AS (PARTITION BY created_month ORDER BY cutoff DESC)
), tuned AS (
    FROM candidates
    WHERE f1 > 0
    QUALIFY row_number() OVER (PARTITION BY created_month ORDER BY f1 DESC, cutoff DESC) = 1
), cases AS (
    SELECT scored.* REPLACE (IF(retuned, (score_5 >= cutoff)::INT, prediction) AS prediction),
           struct_pack(created_month, retuned) AS g
    FROM scored
    JOIN tuned USING (created_month), (VALUES (TRUE), (FALSE)) ways (retuned)
), figures AS $group_metrics
SELECT created_month, history_rows, own.row_count, cutoff, own.precision, own.recall, own.f1score, own.fraudmissed_dollar,
       fixed.precision AS precision_in_use, fixed.recall AS recall_in_use, fixed.f1score AS f1score_in_use,
       fixed.fraudmissed_dollar AS fraudmissed_dollar_in_use
FROM tuned
JOIN figures own USING (created_month)
JOIN figures fixed USING (created_month)
WHERE own.retuned AND NOT fixed.retuned
