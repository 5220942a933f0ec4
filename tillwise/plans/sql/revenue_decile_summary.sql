SELECT category, decile, count(*) AS transaction_count, min(revenue) AS min_revenue,
       max(revenue) AS max_revenue, sum(cents) / 100 AS total_revenue
FROM (
    SELECT *, ntile(10) OVER (PARTITION BY category ORDER BY cents)::INT AS decile
    FROM ({{shared/transactions}})
    WHERE cents IS NOT NULL
)
GROUP BY category, decile
