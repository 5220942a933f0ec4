SELECT customer, sum(cents) / 100 AS total_spending, count(*) AS transaction_count,
       round(sum(cents) / count(cents)) / 100 + 0.0 AS avg_transaction
FROM ({{shared/transactions}})
GROUP BY customer
