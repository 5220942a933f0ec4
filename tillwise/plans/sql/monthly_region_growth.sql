WITH dated AS (FROM ({{shared/transactions}}) WHERE event_time IS NOT NULL),
months AS (
    SELECT generate_series(date_trunc('month', min(event_time)), max(event_time), INTERVAL 1 MONTH)
    FROM dated
),
grid AS (
    SELECT region, strftime(unnest((FROM months)), '%Y-%m') AS month
    FROM (SELECT DISTINCT region FROM dated)
),
totals AS (
    SELECT region, month, coalesce(sum(cents), 0) AS cents
    FROM (FROM grid UNION ALL BY NAME FROM dated)
    GROUP BY region, month
)
SELECT region, month, cents / 100 AS total_revenue,
       (cents - lag(cents, 1) OVER w) / nullif(abs(lag(cents, 1) OVER w), 0) AS month_growth,
       (cents - lag(cents, 12) OVER w) / nullif(abs(lag(cents, 12) OVER w), 0) AS year_growth
FROM totals
WINDOW w AS (PARTITION BY region ORDER BY month)
