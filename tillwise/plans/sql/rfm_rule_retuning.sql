SELECT customer, r, f, m, rfm_sum, segment,
       CASE WHEN least(r, f, m) >= 3 THEN 'Champions'
            WHEN r >= 3 AND m >= 2 THEN 'Potential Loyalist'
            WHEN f >= 3 THEN 'Loyal'
            WHEN r >= 3 THEN 'New / Promising'
            ELSE 'Hibernating / Lost' END AS retuned_segment,
       segment != retuned_segment AS changed
FROM ({{shared/segments}})
