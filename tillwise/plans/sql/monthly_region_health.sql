WITH population AS (
    SELECT *, date_trunc('month', event_time) AS part
    FROM ({{shared/transactions}})
    WHERE event_time IS NOT NULL
),
health AS (
{{shared/health_of_population}})
SELECT strftime(h.part, '%Y-%m') AS month, h.region, h.total_revenue, h.transaction_count,
       h.unique_customers, h.region_health_score, h.health_status,
       h.region_health_score - earlier.region_health_score AS score_change
FROM health h
LEFT JOIN health earlier
       ON earlier.region IS NOT DISTINCT FROM h.region AND earlier.part + INTERVAL 1 MONTH = h.part
