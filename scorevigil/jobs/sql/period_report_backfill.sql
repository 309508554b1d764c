WITH runs AS (
    SELECT run_date::DATE AS run_date, unnest(['current', 'prev30']) AS period_name, unnest([0, 30]) AS days_back
    FROM generate_series(DATE '2018-09-17', DATE '2020-01-13', INTERVAL 7 DAY) AS mondays (run_date)
), cases AS (
    SELECT * REPLACE (coalesce(first_reason_at < run_date, FALSE)::INT AS suspected_fraud),
           struct_pack(run_date, period_name) AS g
    FROM $scored_rows
    JOIN runs ON t >= run_date - days_back - 30 AND t < run_date - days_back
)
FROM $group_metrics
