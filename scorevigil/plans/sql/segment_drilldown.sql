WITH cases AS (
    SELECT *, struct_pack(
        grouped_by,
        partner := IF(contains(grouped_by, 'partner'), partner, NULL),
        product_type := IF(contains(grouped_by, 'product_type'), product_type, NULL),
        state := IF(contains(grouped_by, 'state'), state, NULL)
    ) AS g
    FROM (
        SELECT *, unnest([
            'total', 'partner', 'product_type', 'state',
            'partner+product_type', 'partner+state', 'product_type+state', 'partner+product_type+state'
        ]) AS grouped_by
        FROM $scored_rows
    )
)
FROM $group_metrics
