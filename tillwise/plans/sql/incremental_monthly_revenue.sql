SELECT region, month, sum(cents) / 100 AS total_revenue, count(*) AS transaction_count
FROM ({{shared/merged}})
GROUP BY region, month
