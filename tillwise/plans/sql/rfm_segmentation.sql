SELECT * EXCLUDE (part, max_date) FROM ({{shared/segments}})
