SELECT grouping(region, category, payment_method, month)::INT AS rolled_up,
       region, category, payment_method, month,
       {{shared/measures}}, sum(quantity)::BIGINT AS units_sold
FROM ({{shared/transactions}})
GROUP BY CUBE (region, category, payment_method, month)
HAVING count(*) > 0
