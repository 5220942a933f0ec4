WITH dated AS (
    SELECT region, event_time::DATE AS sale_date, cents
    FROM ({{shared/transactions}})
    WHERE event_time IS NOT NULL
),
dates AS (SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM dated),
grid AS (
    SELECT region, unnest((FROM dates))::DATE AS sale_date FROM (SELECT DISTINCT region FROM dated)
),
totals AS (
    SELECT region, sale_date, coalesce(sum(cents), 0) AS cents
    FROM (FROM grid UNION ALL BY NAME FROM dated)
    GROUP BY region, sale_date
)
SELECT *, (total_revenue - baseline_mean) / nullif(baseline_stddev, 0) AS z, abs(z) > 2 AS is_anomaly
FROM (
    SELECT region, sale_date, cents / 100 AS total_revenue,
           CASE WHEN count(*) OVER w = 28 THEN avg(cents) OVER w / 100 END AS baseline_mean,
           CASE WHEN count(*) OVER w = 28 THEN stddev_samp(cents) OVER w / 100 END AS baseline_stddev
    FROM totals
    WINDOW w AS (PARTITION BY region ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
