WITH candidates AS (
    SELECT product_type, score_5, coalesce(suspected_fraud * loan_amount::DECIMAL(28, 2), 0) - 150 AS saving,
           count(*) OVER downwards AS flagged, sum(saving) OVER downwards AS savings,
           sum(saving * prediction) OVER (PARTITION BY product_type) AS in_use
    FROM $scored_loans
    WINDOW downwards AS (PARTITION BY product_type ORDER BY score_5 DESC)
)
SELECT product_type, IF(savings > 0, score_5, NULL) AS cutoff, IF(savings > 0, flagged, 0) AS flagged_loans,
       greatest(savings, 0)::DECIMAL(28, 2) AS net_savings, in_use::DECIMAL(28, 2) AS net_savings_in_use
FROM candidates
QUALIFY row_number() OVER (PARTITION BY product_type ORDER BY savings DESC, score_5 DESC) = 1
