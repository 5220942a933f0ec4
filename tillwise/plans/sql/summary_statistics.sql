WITH numbers AS (
    SELECT if(isfinite(unit_price), unit_price, NULL) AS unit_price, quantity::DOUBLE AS quantity, revenue
    FROM ({{shared/transactions}})
)
SELECT 'count' AS summary, count(COLUMNS(*)) FROM numbers
UNION ALL SELECT 'mean', avg(COLUMNS(*)) FROM numbers
UNION ALL SELECT 'stddev', stddev_samp(COLUMNS(*)) FROM numbers
UNION ALL SELECT 'min', min(COLUMNS(*)) FROM numbers
UNION ALL SELECT 'max', max(COLUMNS(*)) FROM numbers
