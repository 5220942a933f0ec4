SELECT DISTINCT *,
{{shared/derived}}
FROM transaction_feed
WHERE change_type = 'new'
