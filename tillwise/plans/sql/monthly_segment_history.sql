WITH tx AS ({{shared/transactions}}),
population AS (FROM tx JOIN (SELECT DISTINCT month AS part FROM tx) ON month <= part)
SELECT part AS month, segment, count(*) AS customers FROM (
{{shared/segments_of_population}})
GROUP BY ALL
