SELECT * EXCLUDE (cents, month), hour(event_time)::INT AS hour, day(event_time)::INT AS day,
       (dayofweek(event_time) + 1)::INT AS dayofweek, month(event_time)::INT AS month,
       if(isodow(event_time) >= 6, 1, 0) AS is_weekend,
       if(cents * count(cents) OVER () > sum(cents) OVER (), 1, 0) AS is_high_value,
       if(quantity > 3, 1, 0) AS high_quantity
FROM ({{shared/transactions}})
