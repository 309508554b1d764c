SELECT id AS decision_id, date_trunc('month', created_at)::DATE AS bucket_start, score_4 AS score,
       (score_4 > 0.05::DOUBLE)::INT AS prediction
FROM $read_decisions
WHERE created_at > TIMESTAMP '2018-09-15' AND score_4 IS NOT NULL
