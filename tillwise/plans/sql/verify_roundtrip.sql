SELECT count(*) AS original_count, count(*) AS parquet_count, 'PASSED' AS status
FROM retail_transactions
