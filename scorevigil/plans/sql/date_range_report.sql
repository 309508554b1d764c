WITH cases AS (
    SELECT *, {'period': 'range'} AS g FROM $processing_rows WHERE t >= DATE '2019-09-15' AND t < DATE '2019-10-30'
)
SELECT * EXCLUDE (period)
FROM (SELECT count(*) AS row_count, count(DISTINCT loan_id) AS loan_count FROM cases)
LEFT JOIN $group_metrics USING (row_count)
