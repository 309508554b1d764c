-- One row per scored loan of `dated_loans`, which holds the columns of `loans` and the time `t` that dates them.
WITH newest AS (
    SELECT loan.*, decision.score_4, decision.score_5_old, decision.score_5_new, decision.score_5
    FROM dated_loans loan
    JOIN $read_decisions decision USING (customer_application_id)
    WHERE loan.t > TIMESTAMP '2018-09-15' AND decision.local_at >= loan.t
    QUALIFY row_number() OVER (PARTITION BY loan.id ORDER BY decision.created_at DESC, decision.id DESC) = 1
), history AS (
    SELECT id AS customer_id, high_confidence_fraud_indicator AS marked,
           (SELECT count(*) FROM confirmed_fraud_logs log WHERE log.customer_id = customers.id) AS logs,
           (SELECT count(*) FROM customer_fraud_reasons WHERE customer_id = customers.id) AS reasons,
           (SELECT min(created_at) FROM customer_fraud_reasons WHERE customer_id = customers.id) AS first_reason_at
    FROM customers
)
SELECT newest.id AS loan_id, newest.* EXCLUDE (id), product_type, partner, first_reason_at,
       date_trunc('week', t)::DATE AS created_week,
       date_trunc('month', t)::DATE AS created_month,
       coalesce(status IN ('current', 'late', 'paid_off', 'charged_off'), FALSE)::INT AS issued,
       (logs > 0 OR marked IS TRUE)::INT AS high_confidence_fraud_indicator,
       (reasons > 0)::INT AS suspected_fraud,
       (score_5 > 0.05::DOUBLE)::INT AS prediction,
       greatest(logs, 1) AS copies
FROM newest
JOIN customer_applications application ON application.id = newest.customer_application_id
JOIN history USING (customer_id)
WHERE isfinite(score_5)
