WITH cells AS (
    SELECT transaction_count AS row_total, unnest([0, 1]) AS flag,
           unnest([normal_quantity, high_quantity]) AS observed
    FROM ({{high_quantity_by_payment}})
),
expectations AS (
    SELECT *, row_total * sum(observed) OVER (PARTITION BY flag) / sum(observed) OVER () AS expected
    FROM cells
)
SELECT coalesce(sum(observed), 0)::BIGINT AS transaction_count,
       CASE WHEN min(expected) > 0 AND count(*) > 2 THEN sum((observed - expected) ** 2 / expected)
       END AS chi_square,
       CASE WHEN chi_square IS NOT NULL THEN (count(*) // 2 - 1)::INT END AS degrees_of_freedom,
       sqrt(chi_square / transaction_count) AS cramers_v
FROM expectations
