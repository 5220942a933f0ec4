WITH versions AS (
    SELECT DISTINCT * FROM transaction_feed
    UNION ALL BY NAME
    SELECT 'loaded' AS change_type, * FROM retail_transactions
)
SELECT id, (row_number() OVER in_order)::INTEGER AS version, change_id, change_type,
       sent_at AS valid_from, lead(sent_at) OVER in_order AS valid_to,
       lead(change_type) OVER in_order IS NULL AND change_type != 'void' AS is_current,
       transaction_id, customer, region, category, unit_price, quantity, "timestamp", payment_method
FROM versions
WINDOW in_order AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
