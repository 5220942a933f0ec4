SELECT id, transaction_id, customer, region, event_time, revenue,
       rank() OVER (PARTITION BY region ORDER BY cents DESC NULLS LAST) AS revenue_rank,
       sum(cents) OVER (PARTITION BY region
                        ORDER BY event_time NULLS FIRST, transaction_id NULLS FIRST, id
                       ) / 100 AS running_revenue,
       ntile(4) OVER (ORDER BY cents NULLS FIRST, transaction_id NULLS FIRST, id)::INT AS revenue_quartile,
       lag(revenue) OVER (PARTITION BY customer
                          ORDER BY event_time NULLS FIRST, transaction_id NULLS FIRST, id
                         ) AS prev_revenue
FROM ({{shared/transactions}})
