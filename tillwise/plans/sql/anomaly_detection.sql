SELECT id, transaction_id, customer, category, revenue, z, abs(score) > 2 AS is_anomaly,
       round(mean) / 100 AS category_mean, round(deviation) / 100 AS category_stddev,
       round((cents - mean) / nullif(deviation, 0), 3) + 0.0 AS category_z,
       abs(cents - mean) / nullif(deviation, 0) > 2 AS category_anomaly
FROM (
    SELECT *, avg(cents) OVER (PARTITION BY category) AS mean,
           stddev_samp(cents) OVER (PARTITION BY category) AS deviation
    FROM ({{shared/scored}})
)
