SELECT coalesce(month, 'unknown') AS month, count(*) AS row_count, sum(cents) / 100 AS total_revenue
FROM ({{shared/transactions}})
GROUP BY 1
