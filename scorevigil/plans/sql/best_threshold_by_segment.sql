WITH candidates AS (
    SELECT partner, product_type, score_5 AS cutoff,
           count(*) OVER downwards AS flagged_rows,
           sum(suspected_fraud) OVER downwards AS caught,
           sum(suspected_fraud) OVER segment AS frauds,
           2 * sum(suspected_fraud * prediction) OVER segment / sum(suspected_fraud + prediction) OVER segment AS in_use
    FROM $scored_rows
    WINDOW segment AS (PARTITION BY partner, product_type),
           downwards AS (PARTITION BY partner, product_type ORDER BY score_5 DESC)
)
SELECT partner, product_type, cutoff, flagged_rows, caught / flagged_rows AS precision, caught / frauds AS recall,
       2 * caught / (frauds + flagged_rows) AS f1score, in_use AS f1score_in_use
FROM candidates
WHERE frauds > 0
QUALIFY row_number() OVER (PARTITION BY partner, product_type ORDER BY f1score DESC, cutoff DESC) = 1
