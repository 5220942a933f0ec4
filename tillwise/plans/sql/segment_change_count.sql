SELECT count(*) AS changed_count FROM ({{segment_changes}})
