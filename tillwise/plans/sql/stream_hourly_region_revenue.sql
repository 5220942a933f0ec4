SELECT region, date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (NOT late) AS transaction_count,
       sum(cents) FILTER (NOT late) / 100 AS total_revenue, count(*) FILTER (late) AS late_count
FROM (SELECT *, sent_at > event_time + INTERVAL 24 HOURS AS late FROM ({{shared/new_purchases}}))
WHERE event_time IS NOT NULL
GROUP BY ALL
