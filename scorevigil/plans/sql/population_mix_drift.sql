WITH facts AS (
    FROM (SELECT created_week, t, partner, product_type, state, payment_method FROM $scored_loans)
    UNPIVOT INCLUDE NULLS (value FOR attribute_name IN (partner, product_type, state, payment_method))
), samples AS (
    SELECT created_week, attribute_name, value, 0 AS at_launch FROM facts
    UNION ALL
    SELECT weeks.created_week, attribute_name, value, 1
    FROM (SELECT DISTINCT created_week FROM facts) weeks JOIN facts ON t < DATE '2018-11-14'
), shares AS (
    SELECT created_week, attribute_name, sum(1 - at_launch) AS in_week, sum(at_launch) AS in_launch,
           in_week / sum(in_week) OVER mix - in_launch / nullif(sum(in_launch) OVER mix, 0) AS gap
    FROM samples
    GROUP BY created_week, attribute_name, value
    WINDOW mix AS (PARTITION BY created_week, attribute_name)
)
SELECT created_week, attribute_name, sum(abs(gap)) / 2 AS distance,
       sum(IF(in_launch = 0, in_week, 0))::BIGINT AS unseen_loans
FROM shares
GROUP BY ALL
