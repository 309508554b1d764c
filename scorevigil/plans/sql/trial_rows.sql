-- The loans dated by their creation, repeated per log and per newest identity check.
FROM $scored_rows
LEFT JOIN (FROM identity_risk WHERE row_num_recent = 1) USING (customer_application_id)
