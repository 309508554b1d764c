-- The top-level members of every readable score document, with their score: a finite number, NaN or null.
WITH members AS (
    SELECT id, customer_application_id, created_at,
           unnest(json_keys(model_scores)) AS model_key,
           unnest(json_extract(model_scores, '$.*')) AS member
    FROM (SELECT DISTINCT * REPLACE (IF(json_valid(model_scores), model_scores, NULL) AS model_scores)
          FROM fraud_decisions)
), texts AS (
    SELECT *, json_extract_string(member, '$.score') AS text FROM members
)
SELECT id AS decision_id, model_key, customer_application_id, created_at,
       CASE WHEN text = 'NaN' THEN 'NaN'::DOUBLE
            WHEN regexp_full_match(text, '[0-9.eE+-]+') AND isfinite(TRY_CAST(text AS DOUBLE)) THEN text::DOUBLE
       END AS score
FROM texts
