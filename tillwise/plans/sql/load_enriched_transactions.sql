SELECT * EXCLUDE (cents, month) FROM ({{shared/transactions}})
