WITH sales AS (
    SELECT region, month, category, grouping(category) AS is_region,
           any_value(12 * year(event_time) + month(event_time)) AS month_number,
           sum(cents) AS cents, sum(quantity) AS units
    FROM ({{shared/transactions}})
    WHERE cents IS NOT NULL AND event_time IS NOT NULL AND quantity > 0
    GROUP BY region, month, ROLLUP (category)
), steps AS (
    SELECT new.region, new.month, new.is_region, new.cents AS r1, old.cents AS r0,
           sign(r0) * ((2 * new.units * abs(r0) + old.units) // (2 * old.units)) AS base
    FROM sales new JOIN sales old
      ON new.region IS NOT DISTINCT FROM old.region AND new.category IS NOT DISTINCT FROM old.category
     AND new.is_region = old.is_region AND new.month_number = old.month_number + 1
), effects AS (
    SELECT region, month, sum(is_region * (r1 - r0)) AS change,
           sum(is_region * (base - r0)) AS volume, sum((1 - is_region) * (r1 - base)) AS price
    FROM steps GROUP BY region, month
)
SELECT region, month, change / 100 AS revenue_change, volume / 100 AS volume_effect,
       price / 100 AS price_effect, (change - volume - price) / 100 AS mix_effect
FROM effects
