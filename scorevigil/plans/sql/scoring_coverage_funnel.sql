WITH staged AS (
    SELECT *, CASE WHEN (customer_application_id IN (SELECT id FROM customer_applications)) IS NOT TRUE THEN 1
                   WHEN (customer_id IN (SELECT id FROM customers)) IS NOT TRUE THEN 2
                   WHEN decision_count = 0 THEN 3
                   WHEN usable_score IS NULL THEN 4
                   ELSE 5 END AS stage
    FROM $loans_with_decisions
)
SELECT date_trunc('week', created_date)::DATE AS created_week, count(*) AS loan_count,
       count(*) FILTER (stage = 1) AS no_application, count(*) FILTER (stage = 2) AS no_customer,
       count(*) FILTER (stage = 3) AS no_decision, count(*) FILTER (stage = 4) AS no_score,
       count(*) FILTER (stage = 5) AS scored, count(*) FILTER (stage = 4 AND usable_count > 0) AS masked
FROM staged
GROUP BY ALL
