SELECT avg(total_spending) AS average FROM ({{customer_spending}})
