WITH retuned AS ({{rfm_rule_retuning}})
SELECT label AS segment,
       (SELECT count(*) FROM retuned r WHERE r.segment = label) AS original_count,
       (SELECT count(*) FROM retuned r WHERE r.retuned_segment = label) AS retuned_count,
       (SELECT count(*) FROM retuned r WHERE r.segment = label AND changed) AS changed_count
FROM (SELECT segment AS label FROM retuned UNION SELECT retuned_segment FROM retuned)
