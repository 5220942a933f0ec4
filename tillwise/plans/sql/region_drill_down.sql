SELECT id, transaction_id, customer, category, revenue, event_time
FROM ({{shared/transactions}})
WHERE region = 'North'
