-- Scores and segments within each `part` of the transactions in `population`.
SELECT *, r + f + m AS rfm_sum, concat('R', r, 'F', f, 'M', m) AS rfm_cell, (f + m) / 2 AS fm,
       CASE WHEN r = 4 AND f = 4 AND m = 4 THEN 'Champions'
            WHEN f + m >= 6 THEN 'Loyal'
            WHEN r >= 3 AND f + m >= 4 THEN 'Potential Loyalist'
            WHEN r >= 3 THEN 'New / Promising'
            ELSE 'Hibernating / Lost' END AS segment
FROM (
    SELECT *,
           (5 - ntile(4) OVER (PARTITION BY part
                               ORDER BY recency_days NULLS FIRST, customer NULLS FIRST))::INT AS r,
           ntile(4) OVER (PARTITION BY part
                          ORDER BY frequency, recency_days NULLS FIRST, customer NULLS FIRST)::INT AS f,
           ntile(4) OVER (PARTITION BY part
                          ORDER BY monetary NULLS FIRST, frequency, recency_days NULLS FIRST,
                                   customer NULLS FIRST)::INT AS m
    FROM (
        SELECT part, customer, max(max(event_time)) OVER () AS max_date,
               (max(max(event_time)) OVER ()::DATE - max(event_time)::DATE)::INT AS recency_days,
               count(*) AS frequency, sum(cents) / 100 AS monetary
        FROM population
        GROUP BY part, customer
    )
)
