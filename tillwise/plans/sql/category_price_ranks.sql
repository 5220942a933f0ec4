SELECT *, rank() OVER (PARTITION BY region ORDER BY avg_revenue_per_unit DESC)::INT AS category_rank
FROM (
    SELECT region, category, round(sum(unit) / count(unit)) / 100 AS avg_revenue_per_unit
    FROM (SELECT *, round(cents / nullif(quantity, 0)) AS unit FROM ({{shared/transactions}}))
    GROUP BY region, category
)
