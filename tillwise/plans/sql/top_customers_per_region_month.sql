SELECT region, month, customer, sum(cents) / 100 AS total_spending, count(*) AS transaction_count,
       rank() OVER (PARTITION BY region, month ORDER BY sum(cents) DESC)::INT AS spending_rank
FROM ({{shared/transactions}})
WHERE customer IS NOT NULL AND cents IS NOT NULL AND event_time IS NOT NULL
GROUP BY region, month, customer
QUALIFY spending_rank <= 10
