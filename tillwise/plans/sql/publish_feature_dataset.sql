SELECT * REPLACE (nullif(region, '') AS region) FROM ({{transaction_features}})
