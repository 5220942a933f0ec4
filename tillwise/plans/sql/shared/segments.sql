WITH population AS (SELECT *, 0 AS part FROM ({{shared/transactions}}))
{{shared/segments_of_population}}
