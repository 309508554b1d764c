-- One row per distinct decision and top-level key that holds a finite score.
SELECT decision_id, model_key, customer_application_id, created_at, score
FROM $document_members
WHERE isfinite(score)
