SELECT customer, window_start, count(*) AS transaction_count, sum(cents) / 100 AS total_revenue
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM ({{shared/transactions}})
    WHERE payment_method = 'credit_card' AND customer IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY customer, window_start
HAVING count(*) >= 5
