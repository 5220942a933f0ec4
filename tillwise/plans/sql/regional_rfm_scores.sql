WITH population AS (SELECT *, region AS part FROM ({{shared/transactions}}))
SELECT part AS region, customer, recency_days, frequency, monetary, r, f, m FROM (
{{shared/segments_of_population}})
