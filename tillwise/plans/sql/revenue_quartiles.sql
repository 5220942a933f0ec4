SELECT id, transaction_id, customer, revenue, revenue_quartile
FROM ({{transaction_window_analytics}})
