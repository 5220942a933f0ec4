SELECT count(*) AS transaction_count FROM retail_transactions
