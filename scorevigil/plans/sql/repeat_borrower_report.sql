WITH histories AS (
    SELECT id AS loan_id, rank() OVER (PARTITION BY customer_id ORDER BY created_date NULLS LAST) - 1 AS earlier,
           CASE WHEN earlier = 0 THEN 'first' WHEN earlier = 1 THEN 'second'
                WHEN earlier < 10 THEN 'repeat' ELSE 'serial' END AS history
    FROM loans
), cases AS (
    SELECT *, struct_pack(history) AS g FROM $scored_rows JOIN histories USING (loan_id)
)
FROM (SELECT history, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count FROM cases GROUP BY history)
JOIN $group_metrics USING (history, row_count)
