WITH tx AS ({{shared/transactions}}),
population AS (
    SELECT *, 'to' AS part FROM tx
    UNION ALL
    SELECT *, 'from' FROM tx WHERE event_time::DATE <= (SELECT max(event_time)::DATE - 90 FROM tx)
),
segments AS (
{{shared/segments_of_population}})
SELECT earlier.segment AS from_segment, today.segment AS to_segment, count(*) AS customers
FROM (FROM segments WHERE part = 'to') today
LEFT JOIN (FROM segments WHERE part = 'from') earlier
       ON earlier.customer IS NOT DISTINCT FROM today.customer
GROUP BY ALL
