SELECT count(*) FILTER (abs(score) > 2) AS original_count,
       count(*) FILTER (abs(score) > 1.5) AS new_count,
       new_count - original_count AS additional,
       CASE sign(additional) WHEN 1 THEN 'more' WHEN 0 THEN 'same' ELSE 'fewer' END AS outcome
FROM ({{shared/scored}})
