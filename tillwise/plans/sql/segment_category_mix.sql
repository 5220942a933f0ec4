SELECT segment, category, count(DISTINCT [t.customer]) AS customers, count(*) AS transaction_count,
       sum(cents) / 100 AS total_revenue
FROM ({{shared/transactions}}) t
JOIN ({{shared/segments}}) s ON s.customer IS NOT DISTINCT FROM t.customer
GROUP BY segment, category
