SELECT c.rule_set, customer, r, f, m, rule_id, coalesce(s.segment, 'Needs Attention') AS segment
FROM (
    SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM segment_rules)) AS rule_set
    FROM ({{rfm_scores}})
) c
LEFT JOIN segment_rules s
       ON s.rule_set = c.rule_set
      AND r BETWEEN coalesce(min_r, 1) AND coalesce(max_r, 4)
      AND f BETWEEN coalesce(min_f, 1) AND coalesce(max_f, 4)
      AND m BETWEEN coalesce(min_m, 1) AND coalesce(max_m, 4)
QUALIFY row_number() OVER (PARTITION BY c.rule_set, customer ORDER BY priority, rule_id) = 1
