WITH centred AS (
    SELECT *, median(cents) OVER (PARTITION BY category) AS middle FROM ({{shared/transactions}})
),
scaled AS (SELECT *, median(abs(cents - middle)) OVER (PARTITION BY category) AS mad FROM centred)
SELECT id, category, revenue, middle / 100 AS category_median, mad / 100 AS category_mad,
       (cents - middle) / (1.4826 * mad) AS robust_z
FROM scaled
WHERE mad > 0 AND abs(robust_z) > 3
