SELECT customer, count(*) AS transaction_count, min(event_time) AS first_purchase,
       max(event_time) AS last_purchase, sum(round(revenue * 100)) / 100 AS total_spending,
       count(DISTINCT event_time::DATE) AS active_days,
       first(category ORDER BY in_category DESC, category) FILTER (category IS NOT NULL) AS top_category,
       avg(is_weekend) AS weekend_share, avg(is_high_value) AS high_value_share,
       avg(high_quantity) AS high_quantity_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY customer, category) AS in_category
    FROM ({{transaction_features}})
)
GROUP BY customer
