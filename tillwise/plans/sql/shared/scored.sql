SELECT *, (cents - avg(cents) OVER ()) / nullif(stddev_samp(cents) OVER (), 0) AS score,
       round(score, 3) + 0.0 AS z
FROM ({{shared/transactions}})
