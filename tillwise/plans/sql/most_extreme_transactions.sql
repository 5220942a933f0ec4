SELECT row_number() OVER (ORDER BY abs(z) DESC NULLS LAST, id)::INT AS place,
       id, transaction_id, customer, category, revenue, z, abs(score) > 2 AS is_anomaly
FROM ({{shared/scored}})
QUALIFY place <= 20
