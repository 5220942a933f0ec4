SELECT region, id, transaction_id, customer, category, revenue, event_time
FROM ({{shared/transactions}})
WHERE region IS NOT DISTINCT FROM (
    SELECT first(region ORDER BY total_revenue DESC, region NULLS FIRST) FROM ({{revenue_by_region}})
)
