WITH triangle AS (
    SELECT created_week, least((DATE '2020-01-15' - created_week) // 7, 26)::INT AS age_weeks, age,
           count(*) AS loan_count,
           count(*) FILTER (first_reason_at < created_week + 7 * age) AS known,
           count(*) FILTER (first_reason_at < created_week + 7 * (age + 1)) AS known_next
    FROM (SELECT *, unnest(range(1, 27))::INT AS age FROM $scored_loans)
    GROUP BY ALL
), factors AS (
    SELECT age, sum(known_next) / nullif(sum(known), 0) AS factor FROM triangle WHERE age_weeks > age GROUP BY age
)
SELECT created_week, age_weeks, loan_count, known AS known_fraud,
       known * coalesce((SELECT product(factor) FROM factors WHERE age >= age_weeks), 1) / loan_count AS projected_rate
FROM triangle
WHERE age = age_weeks
