-- One row per scored loan, dated by its creation.
WITH dated_loans AS (SELECT *, created_date AS t FROM loans)
FROM $score_dated_loans
