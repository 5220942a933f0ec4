WITH split AS (
    SELECT *, '^' || repeat('("(?:[^"]|"")*"|[^,"][^,]*|),', 9) || '$' AS pattern
    FROM till_export_lines
),
unquoted AS (
    SELECT *, regexp_matches(line_text || ',', pattern) AS has_nine,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1)] AS f
    FROM split
),
judged AS (
    SELECT line_id,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN has_nine
                 AND (f[1] IS NULL OR try_cast(regexp_extract(f[1], '^-?\d+$') AS BIGINT) IS NOT NULL)
                 AND (f[7] IS NULL OR try_cast(regexp_extract(f[7], '^-?\d+$') AS INT) IS NOT NULL)
                 AND (f[6] IS NULL OR regexp_full_match(f[6], '-?(\d+\.?\d*|\.\d+)')) THEN 'ok'
                ELSE 'rejected' END AS status,
           if(status = 'ok', f, NULL) AS v
    FROM unquoted
)
SELECT line_id, status, v[1]::BIGINT AS id, v[2] AS transaction_id, v[3] AS customer, v[4] AS region,
       v[5] AS category, v[6]::DOUBLE AS unit_price, v[7]::INT AS quantity, v[8] AS "timestamp",
       v[9] AS payment_method
FROM judged
