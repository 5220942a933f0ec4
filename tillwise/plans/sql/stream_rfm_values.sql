SELECT customer, max(event_time) AS last_purchase,
       (max(max(event_time)) OVER ()::DATE - max(event_time)::DATE)::INT AS recency_days,
       count(*) AS frequency, sum(cents) / 100 AS monetary
FROM ({{shared/transactions}})
GROUP BY customer
