SELECT category,
       {{shared/measures}}, sum(quantity)::BIGINT AS units_sold
FROM ({{shared/transactions}})
GROUP BY category
