SELECT *, avg(total_spending) OVER () AS avg_customer_spending,
       if(round(total_spending * 100) > avg(round(total_spending * 100)) OVER (),
          'High Value', 'Regular') AS customer_type
FROM ({{customer_spending}})
