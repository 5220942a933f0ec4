-- Region health within each `part` of the transactions in `population`.
SELECT *, 5 - revenue_rank AS revenue_score, 5 - transaction_rank AS transaction_score,
       5 - customer_rank AS customer_score,
       15 - revenue_rank - transaction_rank - customer_rank AS region_health_score,
       CASE WHEN region_health_score >= 10 THEN 'Strong'
            WHEN region_health_score >= 7 THEN 'Moderate'
            ELSE 'Needs Attention' END AS health_status
FROM (
    SELECT *,
           dense_rank() OVER (PARTITION BY part ORDER BY total_revenue DESC)::INT AS revenue_rank,
           dense_rank() OVER (PARTITION BY part ORDER BY transaction_count DESC)::INT AS transaction_rank,
           dense_rank() OVER (PARTITION BY part ORDER BY unique_customers DESC)::INT AS customer_rank
    FROM (
        SELECT part, region, sum(cents) / 100 AS total_revenue, count(*) AS transaction_count,
               count(DISTINCT customer) AS unique_customers,
               round(sum(cents) / count(cents)) / 100 AS avg_revenue
        FROM population
        GROUP BY part, region
    )
)
