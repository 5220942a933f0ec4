SELECT customer, recency_days, frequency, monetary, r, f, m
FROM ({{shared/segments}})
WHERE r <= 2 AND f + m >= 6
