WITH checked AS (
    SELECT coalesce(transaction_id, '') = '' AS missing_transaction_id,
           coalesce(customer, '') = '' AS missing_customer,
           coalesce(region, '') = '' AS missing_region,
           coalesce(category, '') = '' AS missing_category,
           unit_price IS NULL AS missing_unit_price,
           quantity IS NULL AS missing_quantity,
           coalesce("timestamp", '') = '' AS missing_timestamp,
           coalesce(payment_method, '') = '' AS missing_payment_method,
           quantity IS NOT DISTINCT FROM 0 AS zero_quantity,
           event_time IS NULL AND NOT missing_timestamp AS malformed_timestamp
    FROM ({{shared/transactions}})
),
counts AS (
    SELECT coalesce(sum(COLUMNS(*)::INT), 0)::BIGINT
    FROM (SELECT *, greatest(*COLUMNS(*)) AS "any" FROM checked)
)
SELECT *, (SELECT count(*) FROM checked) - failed_rows AS passed_rows
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE failed_rows)
