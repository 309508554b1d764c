-- Every loan is paired with all its qualifying decisions, and its state is worked out at each moment that brings news.
WITH loan AS (
    SELECT id AS loan_id, customer_application_id, created_date,
           (SELECT min(created_at) FROM customer_fraud_reasons WHERE customer_id = loans.customer_id) AS first_reason_at
    FROM loans
    WHERE created_date > TIMESTAMP '2018-09-15'
      AND customer_id IN (SELECT id FROM customers)
      AND customer_application_id IN (SELECT id FROM customer_applications)
), news AS (
    SELECT loan_id, first_reason_at, greatest(loaded_at, created_date) AS moment,
           {'made': created_at, 'id': id, 'score': usable_score} AS decision
    FROM loan JOIN $read_decisions USING (customer_application_id)
    WHERE local_at >= created_date AND loaded_at NOTNULL
    UNION ALL
    SELECT loan_id, first_reason_at, greatest(first_reason_at, created_date), NULL FROM loan
), states AS (
    SELECT DISTINCT loan_id, moment, (max(decision) OVER (PARTITION BY loan_id ORDER BY moment)).score AS score_5,
           coalesce(first_reason_at <= moment, FALSE)::INT AS suspected_fraud
    FROM news
), changes AS (
    FROM states
    WINDOW line AS (PARTITION BY loan_id ORDER BY moment)
    QUALIFY score_5 IS DISTINCT FROM lag(score_5) OVER line OR suspected_fraud <> lag(suspected_fraud) OVER line
)
SELECT loan_id, moment AS valid_from, lead(moment) OVER (PARTITION BY loan_id ORDER BY moment) AS valid_to,
       score_5, (score_5 > 0.05::DOUBLE)::INT AS prediction, suspected_fraud
FROM changes
QUALIFY score_5 NOTNULL
