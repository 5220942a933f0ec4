SELECT *,
{{shared/derived}}
FROM ({{merge_transaction_feed}})
