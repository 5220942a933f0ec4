WITH population AS (SELECT *, 0 AS part FROM ({{shared/transactions}}))
SELECT * EXCLUDE (part) FROM (
{{shared/health_of_population}})
