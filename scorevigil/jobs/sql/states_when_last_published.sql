SELECT * EXCLUDE (valid_to)
FROM $record_history
WHERE valid_from <= TIMESTAMP '2019-12-01' AND coalesce(valid_to > TIMESTAMP '2019-12-01', TRUE)
