WITH population AS (
    SELECT *, 'old' AS part FROM ({{shared/transactions}})
    UNION ALL BY NAME
    SELECT *, 'new' AS part FROM ({{shared/merged}})
),
segments AS (
{{shared/segments_of_population}})
SELECT coalesce(o.customer, n.customer) AS customer, o.segment AS old_segment, n.segment AS new_segment
FROM (FROM segments WHERE part = 'old') o
FULL JOIN (FROM segments WHERE part = 'new') n ON o.customer IS NOT DISTINCT FROM n.customer
WHERE o.segment IS DISTINCT FROM n.segment
