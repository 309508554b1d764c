WITH banded AS (
    SELECT *, len([edge FOR edge IN [0.01, 0.02, 0.05, 0.1, 0.2, 0.5] IF edge::DOUBLE < score_5])::INT AS score_band,
           least(greatest(score_5, 1e-6), 0.999999::DOUBLE) AS chance
    FROM $scored_rows
)
SELECT created_month, score_band, count(*) AS row_count, avg(score_5) AS avg_score, avg(suspected_fraud) AS fraud_rate,
       avg((score_5 - suspected_fraud) ^ 2) AS brier, avg(-ln(IF(suspected_fraud = 1, chance, 1 - chance))) AS log_loss
FROM banded
GROUP BY ALL
