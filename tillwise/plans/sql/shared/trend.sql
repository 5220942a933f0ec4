-- Select-list items: how `cents` compares with `previous`.
previous / 100 AS previous_revenue,
(cents - previous) / 100 AS revenue_change,
CASE WHEN previous IS NULL THEN 'First Purchase'
     WHEN cents > previous THEN 'Increase'
     WHEN cents < previous THEN 'Decrease'
     ELSE 'No Change' END AS purchase_trend
