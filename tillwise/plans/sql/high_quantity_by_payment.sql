SELECT payment_method, count(*) FILTER (coalesce(quantity, 0) <= 3) AS normal_quantity,
       count(*) FILTER (quantity > 3) AS high_quantity, count(*) AS transaction_count,
       round(10000 * high_quantity / transaction_count) / 100 AS high_pct
FROM retail_transactions
GROUP BY payment_method
