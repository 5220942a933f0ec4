SELECT customer, recency_days, frequency, monetary, segment,
       CASE segment WHEN 'Champions' THEN 'VIP rewards and exclusive offers'
                    WHEN 'Loyal' THEN 'Loyalty rewards and cross-sell offers'
                    WHEN 'Potential Loyalist' THEN 'Personalized offers to build loyalty'
                    WHEN 'New / Promising' THEN 'Welcome offers and product recommendations'
                    WHEN 'Hibernating / Lost' THEN 'Re-engagement campaign and special discount'
       END AS marketing_action
FROM ({{shared/segments}})
