SELECT id, customer, transaction_id, event_time, revenue,
       {{shared/trend}}
FROM (
    SELECT *, lag(cents) OVER (PARTITION BY customer
                               ORDER BY event_time NULLS FIRST, transaction_id NULLS FIRST, id
                              ) AS previous
    FROM ({{shared/transactions}})
)
