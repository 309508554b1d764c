WITH versions AS (
    SELECT *, unnest([4, 5]) AS model_version, unnest([score_4, score_5]) AS own, unnest([score_5, score_4]) AS other
    FROM $scored_rows
    WHERE score_4 IS NOT NULL
), cases AS (
    SELECT struct_pack(created_month, model_version) AS g, suspected_fraud, loan_amount,
           own AS score_5, (own > 0.05::DOUBLE)::INT AS prediction
    FROM versions
), alone AS (
    SELECT created_month, model_version,
           count(*) FILTER (own > 0.05::DOUBLE AND other <= 0.05::DOUBLE AND suspected_fraud = 1) AS sole_catches,
           count(*) FILTER (own > 0.05::DOUBLE AND other <= 0.05::DOUBLE AND suspected_fraud = 0) AS sole_false_alarms
    FROM versions
    GROUP BY ALL
)
FROM $group_metrics
JOIN alone USING (created_month, model_version)
