SELECT id, transaction_id, customer, region, category, unit_price, quantity, "timestamp",
       payment_method, change_id AS last_change_id
FROM (FROM retail_transactions UNION ALL BY NAME FROM transaction_feed)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
    AND change_type IS DISTINCT FROM 'void'
