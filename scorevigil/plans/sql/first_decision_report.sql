-- Every loan is paired with each of its qualifying decisions, which are ranked from both ends.
WITH ranked AS (
    SELECT loan.*, decision.usable_score,
           row_number() OVER (PARTITION BY loan.id ORDER BY decision.created_at, decision.id) AS place,
           count(*) OVER (PARTITION BY loan.id) AS last_place
    FROM loans loan
    JOIN $read_decisions decision USING (customer_application_id)
    WHERE loan.created_date > TIMESTAMP '2018-09-15' AND decision.local_at >= loan.created_date
      AND customer_application_id IN (SELECT id FROM customer_applications)
      AND customer_id IN (SELECT id FROM customers)
), ends AS (
    SELECT id, customer_id, loan_amount, date_trunc('week', created_date)::DATE AS created_week,
           max(usable_score) FILTER (place = 1) AS first_score,
           max(usable_score) FILTER (place = last_place) AS newest_score
    FROM ranked
    GROUP BY ALL
), both_ways AS (
    SELECT ends.*, decision_used, IF(decision_used = 'first', first_score, newest_score) AS score_5,
           (score_5 > 0.05::DOUBLE)::INT AS prediction,
           (EXISTS (FROM customer_fraud_reasons reason WHERE reason.customer_id = ends.customer_id))::INT AS suspected_fraud,
           (first_score > 0.05::DOUBLE) <> (newest_score > 0.05::DOUBLE) AS changed
    FROM ends
    LEFT JOIN confirmed_fraud_logs USING (customer_id), (VALUES ('first'), ('newest')) ways (decision_used)
), cases AS (
    SELECT *, struct_pack(created_week, decision_used) AS g FROM both_ways WHERE score_5 NOTNULL
), shared AS (
    SELECT created_week, decision_used, count(changed) AS shared_rows, count(*) FILTER (changed) AS changed_verdicts
    FROM cases
    GROUP BY ALL
)
FROM $group_metrics
JOIN shared USING (created_week, decision_used)
