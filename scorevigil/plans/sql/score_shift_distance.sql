WITH scored AS $scored_loans,
samples AS (
    SELECT product_type, created_month, score_5, 0 AS at_launch FROM scored
    UNION ALL
    SELECT cohort.product_type, cohort.created_month, score_5, 1
    FROM (SELECT DISTINCT product_type, created_month FROM scored) cohort
    JOIN scored ON cohort.product_type IS NOT DISTINCT FROM scored.product_type AND t < DATE '2018-11-14'
), gaps AS (
    SELECT *, sum(1 - at_launch) OVER upwards / sum(1 - at_launch) OVER cohort
              - sum(at_launch) OVER upwards / nullif(sum(at_launch) OVER cohort, 0) AS gap
    FROM samples
    WINDOW cohort AS (PARTITION BY product_type, created_month),
           upwards AS (PARTITION BY product_type, created_month ORDER BY score_5)
)
SELECT product_type, created_month, count(*) FILTER (at_launch = 0) AS loan_count,
       count(*) FILTER (at_launch = 1) AS baseline_loans, max(abs(gap)) AS distance
FROM gaps
GROUP BY ALL
