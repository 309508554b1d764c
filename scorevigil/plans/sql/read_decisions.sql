-- Each distinct decision with its Chicago time and the scores of both model versions.
WITH scores AS (
    SELECT decision_id AS id,
           max(score) FILTER (model_key = 'fraud/4.1.0' AND isfinite(score)) AS score_4,
           max(score) FILTER (model_key = 'fraud/5.0.0') AS score_5_old,
           max(score) FILTER (model_key = 'fraud/5.0.0/b') AS score_5_new
    FROM $document_members
    GROUP BY ALL
)
SELECT id, customer_application_id, created_at, loaded_at,
       timezone('America/Chicago', timezone('UTC', created_at)) AS local_at,
       coalesce(json_type(IF(json_valid(model_scores), model_scores, NULL)) = 'OBJECT', FALSE) AS readable,
       score_4, score_5_old, score_5_new,
       coalesce(score_5_old, score_5_new) AS score_5,
       IF(isfinite(score_5), score_5, NULL) AS usable_score
FROM (SELECT DISTINCT * FROM fraud_decisions)
LEFT JOIN scores USING (id)
