SELECT *, round(weekend_avg - weekday_avg, 2) AS difference,
       CASE sign(weekend_avg - weekday_avg) WHEN 1 THEN 'Weekend' WHEN -1 THEN 'Weekday' ELSE 'equal'
       END AS higher
FROM (
    SELECT coalesce(max(avg_revenue) FILTER (weekend), 0) AS weekend_avg,
           max(total_revenue) FILTER (weekend) AS weekend_total,
           coalesce(max(transaction_count) FILTER (weekend), 0) AS weekend_count,
           max(units_sold) FILTER (weekend) AS weekend_units,
           coalesce(max(avg_revenue) FILTER (NOT weekend), 0) AS weekday_avg,
           max(total_revenue) FILTER (NOT weekend) AS weekday_total,
           coalesce(max(transaction_count) FILTER (NOT weekend), 0) AS weekday_count,
           max(units_sold) FILTER (NOT weekend) AS weekday_units
    FROM (SELECT *, day_type = 'Weekend' AS weekend FROM ({{weekend_comparison}}))
)
