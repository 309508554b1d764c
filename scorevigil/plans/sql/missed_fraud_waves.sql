-- Every span of every partner is summed, and the best one kept.
WITH days AS (
    SELECT partner, t::DATE AS day, count(*) AS loans,
           count(*) FILTER (suspected_fraud > prediction) AS missed,
           coalesce(sum(loan_amount) FILTER (suspected_fraud > prediction), 0) AS amount
    FROM $scored_loans
    GROUP BY ALL
), starts AS (
    SELECT partner, day AS first_day, sum(loans) OVER own AS all_loans, sum(missed) OVER own AS all_missed
    FROM days
    WINDOW own AS (PARTITION BY partner)
), spans AS (
    SELECT starts.*, day AS last_day, sum(loans) OVER span AS loan_count, sum(missed) OVER span AS missed_loans,
           sum(amount) OVER span AS missed_amount
    FROM starts
    JOIN days ON days.partner IS NOT DISTINCT FROM starts.partner AND day >= first_day
    WINDOW span AS (PARTITION BY starts.partner, first_day ORDER BY day)
), gains AS (
    SELECT *, missed_loans * all_loans - loan_count * all_missed AS gain FROM spans
)
SELECT partner, first_day, last_day, loan_count::BIGINT AS loan_count, missed_loans::BIGINT AS missed_loans,
       gain / all_loans AS excess_missed, missed_amount::DECIMAL(28, 2) AS missed_amount,
       (all_missed - missed_loans) / (all_loans - loan_count) AS outside_rate
FROM gains
WHERE gain > 0
QUALIFY row_number() OVER (PARTITION BY partner ORDER BY gain DESC, last_day, first_day DESC) = 1
