WITH gaps AS (
    SELECT *, if(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTES, 1, 0) AS opens
    FROM ({{shared/transactions}})
    WHERE customer IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY customer ORDER BY event_time)
)
SELECT customer, min(event_time) AS visit_start, max(event_time) AS visit_end,
       count(*) AS transaction_count, sum(cents) / 100 AS total_revenue
FROM (SELECT *, sum(opens) OVER (PARTITION BY customer ORDER BY event_time) AS visit FROM gaps)
GROUP BY customer, visit
