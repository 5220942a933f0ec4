SELECT threshold, id, transaction_id, customer, category, revenue, z
FROM ({{shared/thresholds}})
JOIN ({{shared/scored}}) ON abs(score) > threshold
