SELECT *,
{{shared/derived}}
FROM retail_transactions
