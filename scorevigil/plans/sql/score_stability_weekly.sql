WITH scored AS $scored_loans,
launch AS (SELECT list(score_5 ORDER BY score_5) AS scores, count(*) AS n FROM scored WHERE t < DATE '2018-11-14'),
edges AS (SELECT [scores[ceil(k * n / 10)::INT] FOR k IN range(1, 10)] AS edges FROM launch),
binned AS (SELECT created_week, t, len([edge FOR edge IN edges IF edge < score_5]) AS own_bin FROM scored, edges),
counts AS (
    SELECT created_week, bin, count(*) AS loan_count, count(*) FILTER (own_bin = bin) AS in_bin,
           count(*) FILTER (own_bin = bin AND t < DATE '2018-11-14') AS at_launch
    FROM (SELECT *, unnest(range(10)) AS bin FROM binned)
    GROUP BY ALL
), shares AS (
    SELECT *, (in_bin + 0.5) / (loan_count + 5) AS w,
           (sum(at_launch) OVER (PARTITION BY bin) + 0.5) / (nullif(sum(at_launch) OVER (), 0) + 5) AS v
    FROM counts
)
SELECT created_week, loan_count, sum((w - v) * ln(w / v)) AS psi FROM shares GROUP BY ALL
