WITH cases AS (
    SELECT *, struct_pack(
        created_week, loan_count := count(*) OVER week, extra_copies := (sum(copies - 1) OVER week)::BIGINT
    ) AS g
    FROM $scored_loans
    WINDOW week AS (PARTITION BY created_week)
)
SELECT * EXCLUDE (row_count) FROM $group_metrics
