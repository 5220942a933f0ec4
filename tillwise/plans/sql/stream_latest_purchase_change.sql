SELECT customer, id, event_time, revenue,
       {{shared/trend}}
FROM (
    SELECT *, lag(cents) OVER w AS previous
    FROM ({{shared/transactions}})
    WHERE customer IS NOT NULL AND cents IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY customer ORDER BY event_time, transaction_id NULLS FIRST, id)
    QUALIFY lead(id) OVER w IS NULL
)
