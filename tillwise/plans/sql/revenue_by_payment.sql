SELECT payment_method, avg_revenue, total_revenue, transaction_count
FROM ({{diagnostic_report}})
WHERE section = 'payment_method'
