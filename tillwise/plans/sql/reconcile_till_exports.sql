WITH outcomes AS (
    SELECT file_name,
           CASE WHEN status != 'ok' THEN status
                WHEN EXISTS (FROM retail_transactions t
                             WHERE t.transaction_id = p.transaction_id
                               AND t.unit_price IS NOT DISTINCT FROM p.unit_price
                               AND t.quantity IS NOT DISTINCT FROM p.quantity) THEN 'matched'
                WHEN EXISTS (FROM retail_transactions t WHERE t.transaction_id = p.transaction_id)
                     THEN 'differing'
                ELSE 'missing' END AS outcome
    FROM ({{ingest_till_exports}}) p
    JOIN till_export_lines USING (line_id)
)
SELECT file_name, count(*) FILTER (outcome != 'header') AS line_count,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'matched') AS "matched",
       count(*) FILTER (outcome = 'differing') AS differing,
       count(*) FILTER (outcome = 'missing') AS missing,
       if("matched" = line_count, 'PASSED', 'FAILED') AS status
FROM outcomes
GROUP BY file_name
