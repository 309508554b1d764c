SELECT loan_id, decision_count, id AS decision_id, local_at AS decided_at_local, score_4,
       IF(isfinite(score_5_old), score_5_old, NULL) AS score_5_old,
       IF(isfinite(score_5_new), score_5_new, NULL) AS score_5_new
FROM $loans_with_decisions
