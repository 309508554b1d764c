WITH fraud AS (
    SELECT loan_id, 1 - prediction AS missed, partner, payment_method, product_type, state
    FROM $scored_loans
    WHERE suspected_fraud = 1
), facts AS (
    FROM fraud UNPIVOT INCLUDE NULLS (value FOR name IN (partner, payment_method, product_type, state))
), members (attribute_1, value_1, attribute_2, value_2, missed) AS (
    SELECT name, value, NULL, NULL, missed FROM facts
    UNION ALL
    SELECT a.name, a.value, b.name, b.value, a.missed FROM facts a JOIN facts b USING (loan_id) WHERE a.name < b.name
), slices AS (
    SELECT attribute_1, value_1, attribute_2, value_2, count(*) AS fraud_loans, sum(missed)::BIGINT AS missed_loans,
           (sum(missed) * (SELECT count(*) FROM fraud) - count(*) * (SELECT sum(missed) FROM fraud))
               / (SELECT count(*) FROM fraud) AS excess_missed
    FROM members
    GROUP BY attribute_1, value_1, attribute_2, value_2
)
SELECT (row_number() OVER (
    ORDER BY excess_missed DESC, attribute_1, value_1 NULLS FIRST, attribute_2 NULLS FIRST, value_2 NULLS FIRST
))::INT AS slice_rank, *
FROM slices
QUALIFY slice_rank <= 20
