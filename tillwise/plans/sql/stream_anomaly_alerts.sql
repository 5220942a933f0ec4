WITH tx AS ({{shared/transactions}}),
categories AS (SELECT category, avg(cents) AS mean, stddev_samp(cents) AS deviation FROM tx GROUP BY 1),
scored AS (
    SELECT p.*, (cents - mean) / nullif(deviation, 0) AS category_score,
           (cents - (SELECT avg(cents) FROM tx)) / (SELECT nullif(stddev_samp(cents), 0) FROM tx) AS score
    FROM ({{shared/new_purchases}}) p
    LEFT JOIN categories c ON c.category IS NOT DISTINCT FROM p.category
)
SELECT change_id, id, customer, category, revenue, round(score, 3) + 0.0 AS z,
       round(category_score, 3) + 0.0 AS category_z
FROM scored
WHERE abs(score) > 2 OR abs(category_score) > 2
