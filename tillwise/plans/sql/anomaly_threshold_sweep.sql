SELECT threshold, count(id) AS anomaly_count
FROM ({{shared/thresholds}})
LEFT JOIN ({{shared/scored}}) ON abs(score) > threshold
GROUP BY threshold
