WITH items AS (
    SELECT DISTINCT customer, event_time::DATE AS date, category
    FROM ({{shared/transactions}})
    WHERE customer IS NOT NULL AND category IS NOT NULL AND event_time IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY category) AS baskets FROM items)
SELECT a.category, b.category AS other_category, count(*) AS baskets_both,
       count(*) / a.baskets AS confidence,
       confidence / (b.baskets / (SELECT count(DISTINCT (customer, date)) FROM items)) AS lift
FROM counted a
JOIN counted b ON a.customer = b.customer AND a.date = b.date AND a.category != b.category
GROUP BY a.category, b.category, a.baskets, b.baskets
