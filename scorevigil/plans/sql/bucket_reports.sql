WITH cases AS (
    SELECT *, struct_pack(bucket_unit, bucket_start := date_trunc(bucket_unit, t)::DATE) AS g
    FROM (SELECT *, unnest(['day', 'month', 'quarter']) AS bucket_unit FROM $processing_rows)
)
FROM $group_metrics
