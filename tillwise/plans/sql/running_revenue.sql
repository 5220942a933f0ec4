SELECT id, region, transaction_id, event_time, revenue, running_revenue
FROM ({{transaction_window_analytics}})
