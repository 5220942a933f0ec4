-- Select-list items: revenue in cents and in currency units, event time and its month.
CASE WHEN isfinite(unit_price)
     THEN (round(unit_price::VARCHAR::DECIMAL(27, 10) * quantity, 2) * 100)::BIGINT
END AS cents,
cents / 100 AS revenue,
CASE WHEN strftime(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = "timestamp"
     THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')
END AS event_time,
strftime(event_time, '%Y-%m') AS month
