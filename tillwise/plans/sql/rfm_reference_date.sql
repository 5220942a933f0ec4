SELECT max(event_time) AS max_date FROM ({{shared/transactions}})
