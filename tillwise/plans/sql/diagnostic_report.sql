SELECT CASE WHEN grouping(region) = 0 THEN 'region_category'
            WHEN grouping(month) = 0 THEN 'month'
            ELSE 'payment_method' END AS section,
       region, category, month, payment_method,
       {{shared/measures}}
FROM ({{shared/transactions}})
GROUP BY GROUPING SETS ((region, category), (month), (payment_method))
