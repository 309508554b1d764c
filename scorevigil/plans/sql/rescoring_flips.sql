WITH steps AS (
    SELECT *, lag(usable_score) OVER (PARTITION BY customer_application_id ORDER BY created_at, id) AS previous
    FROM $read_decisions
    WHERE customer_application_id IS NOT NULL AND created_at IS NOT NULL AND usable_score IS NOT NULL
)
SELECT customer_application_id, count(*) AS decision_count,
       first(usable_score ORDER BY created_at, id) AS first_score,
       last(usable_score ORDER BY created_at, id) AS last_score,
       count(*) FILTER ((previous > 0.05::DOUBLE) != (usable_score > 0.05::DOUBLE)) AS flips,
       max(abs(usable_score - previous)) AS largest_jump
FROM steps
GROUP BY customer_application_id
HAVING count(*) >= 2
