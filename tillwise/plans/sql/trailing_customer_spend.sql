SELECT id, customer, event_time,
       date_diff('second', max(event_time) OVER history, event_time) AS seconds_since_previous,
       count(*) OVER recent AS count_30d, coalesce(sum(cents) OVER recent, 0) / 100 AS spending_30d
FROM ({{shared/transactions}})
WHERE customer IS NOT NULL AND event_time IS NOT NULL
WINDOW history AS (PARTITION BY customer ORDER BY event_time
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       recent AS (PARTITION BY customer ORDER BY event_time
                  RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING)
