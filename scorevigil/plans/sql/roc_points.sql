SELECT DISTINCT score_5 AS cutoff,
       (sum(suspected_fraud) OVER downwards)::BIGINT AS true_positives,
       (sum(1 - suspected_fraud) OVER downwards)::BIGINT AS false_positives,
       true_positives / nullif(sum(suspected_fraud) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(sum(1 - suspected_fraud) OVER (), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision
FROM $scored_rows
WINDOW downwards AS (ORDER BY score_5 DESC)
