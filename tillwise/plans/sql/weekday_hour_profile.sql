SELECT *, transaction_count / sum(transaction_count) OVER (PARTITION BY region) AS region_share
FROM (
    SELECT region, (dayofweek(event_time) + 1)::INT AS dayofweek, hour(event_time)::INT AS hour,
           count(*) AS transaction_count, sum(cents) / 100 AS total_revenue
    FROM ({{shared/transactions}})
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
