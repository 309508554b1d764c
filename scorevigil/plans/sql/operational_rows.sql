-- The loans with the operational system's time and whole-dollar amount, repeated per log.
WITH dated_loans AS (SELECT * REPLACE (amount_cents // 100 AS loan_amount), created_at AS t FROM loans)
SELECT *, unnest(range(copies)) AS copy_number FROM $score_dated_loans
