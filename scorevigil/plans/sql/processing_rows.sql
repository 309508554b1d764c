-- The loans dated by the start of processing, repeated per log and per newest identity check.
WITH dated_loans AS (SELECT *, loan_processing_start_time AS t FROM loans)
FROM (SELECT *, unnest(range(copies)) AS copy_number FROM $score_dated_loans)
LEFT JOIN (FROM identity_risk WHERE row_num_recent = 1) USING (customer_application_id)
