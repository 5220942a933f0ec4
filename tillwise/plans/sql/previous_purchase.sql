SELECT id, customer, transaction_id, event_time, revenue, prev_revenue
FROM ({{transaction_window_analytics}})
