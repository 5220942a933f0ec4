SELECT region, total_revenue, transaction_count, unique_customers, region_health_score, health_status
FROM ({{region_health}})
