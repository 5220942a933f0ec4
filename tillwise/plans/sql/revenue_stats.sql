SELECT avg(cents) / 100 AS mean_revenue, stddev_samp(cents) / 100 AS stddev_revenue
FROM ({{shared/transactions}})
