WITH cases AS (
    SELECT *, struct_pack(created_week) AS g
    FROM $scored_rows
    WHERE loan_id IN (
        SELECT loan_id FROM installments WHERE installment_number = 1 AND installment_date <= DATE '2020-01-15' - 64
    )
)
FROM $group_metrics
