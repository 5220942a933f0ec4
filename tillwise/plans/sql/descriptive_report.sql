SELECT CASE WHEN grouping(category) = 0 THEN 'category'
            WHEN grouping(region) = 0 THEN 'region'
            ELSE 'all' END AS dimension,
       coalesce(category, region) AS member,
       {{shared/measures}}, sum(quantity)::BIGINT AS units_sold
FROM ({{shared/transactions}})
GROUP BY GROUPING SETS ((category), (region), ())
