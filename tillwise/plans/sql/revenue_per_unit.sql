SELECT id, transaction_id, region, category, revenue, quantity,
       round(cents / nullif(quantity, 0)) / 100 + 0.0 AS revenue_per_unit
FROM ({{shared/transactions}})
