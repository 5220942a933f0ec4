SELECT id, region, transaction_id, customer, revenue, revenue_rank
FROM ({{transaction_window_analytics}})
