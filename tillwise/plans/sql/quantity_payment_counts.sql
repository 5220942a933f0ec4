SELECT payment_method, if(quantity > 3, 1, 0) AS high_quantity, count(*) AS count
FROM retail_transactions
GROUP BY ALL
