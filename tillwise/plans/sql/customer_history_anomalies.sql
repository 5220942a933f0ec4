SELECT id, customer, event_time, revenue, count(*) OVER history AS history_count,
       (cents - avg(cents) OVER history) / nullif(stddev_samp(cents) OVER history, 0) AS z
FROM ({{shared/transactions}})
WHERE customer IS NOT NULL AND cents IS NOT NULL AND event_time IS NOT NULL
WINDOW history AS (PARTITION BY customer ORDER BY event_time
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
QUALIFY history_count >= 5 AND abs(z) > 2
