SELECT retuned_segment, count(*) AS count FROM ({{rfm_rule_retuning}}) GROUP BY retuned_segment
