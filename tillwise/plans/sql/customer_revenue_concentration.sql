SELECT customer, sum(cents) / 100 AS total_spending, row_number() OVER w AS place,
       sum(sum(cents)) OVER w / 100 AS cumulative_spending,
       sum(sum(cents)) OVER w / nullif(sum(sum(cents)) OVER (), 0) AS cumulative_share
FROM ({{shared/transactions}})
WHERE customer IS NOT NULL AND cents IS NOT NULL
GROUP BY customer
WINDOW w AS (ORDER BY sum(cents) DESC, customer)
