WITH dated AS (
    SELECT *, max(event_time::DATE) OVER () - event_time::DATE < 90 AS is_recent
    FROM ({{transaction_features}}) WHERE event_time IS NOT NULL
), features AS (
    SELECT unnest(['unit_price', 'quantity', 'revenue', 'region', 'category', 'payment_method',
                   'hour', 'dayofweek']) AS feature
), cells AS (
    SELECT * FROM (
        SELECT is_recent, unnest(['unit_price', 'quantity', 'revenue']) AS feature,
               unnest([unit_price, quantity, revenue]) AS number
        FROM dated
    ) WHERE isfinite(number)
    UNION ALL BY NAME
    SELECT is_recent, unnest(['region', 'category', 'payment_method', 'hour', 'dayofweek']) AS feature,
           unnest([region, category, payment_method, hour::VARCHAR, dayofweek::VARCHAR]) AS label
    FROM dated
), counts AS (
    SELECT feature, number, label, count_if(NOT is_recent) AS baseline, count_if(is_recent) AS recent
    FROM cells GROUP BY ALL
), gaps AS (
    SELECT *, nullif(sum(baseline) OVER whole, 0) AS n0, nullif(sum(recent) OVER whole, 0) AS n1,
           abs(baseline / n0 - recent / n1) AS gap,
           abs(sum(baseline) OVER so_far / n0 - sum(recent) OVER so_far / n1) AS cumulative_gap
    FROM counts WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY number)
)
SELECT feature, coalesce(sum(baseline), 0)::BIGINT AS baseline_count,
       coalesce(sum(recent), 0)::BIGINT AS recent_count,
       if(count(number) > 0, max(cumulative_gap), sum(gap) / 2) AS distance
FROM features LEFT JOIN gaps USING (feature) GROUP BY feature
