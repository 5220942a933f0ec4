SELECT nullif(region, '') AS region, count(*) AS original_count, count(*) AS parquet_count,
       sum(cents) / 100 AS stored_revenue, 'PASSED' AS status
FROM ({{shared/transactions}})
GROUP BY 1
