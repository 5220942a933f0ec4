SELECT day_type, avg_revenue, total_revenue, transaction_count, units_sold
FROM (
    SELECT if(isodow(event_time) >= 6, 'Weekend', 'Weekday') AS day_type,
           {{shared/measures}}, sum(quantity)::BIGINT AS units_sold
    FROM ({{shared/transactions}})
    GROUP BY day_type
)
