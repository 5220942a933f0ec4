SELECT id, is_faulty AS verdict
FROM anomaly_reviews
WHERE is_faulty IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY reviewed_at DESC, review_id DESC) = 1
