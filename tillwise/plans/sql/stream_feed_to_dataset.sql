SELECT change_id, id, transaction_id, customer, category, nullif(region, '') AS region, revenue,
       event_time
FROM ({{shared/new_purchases}})
