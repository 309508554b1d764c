WITH cases AS (SELECT *, struct_pack(partner, product_type, created_week) AS g FROM $scored_rows)
FROM $group_metrics
