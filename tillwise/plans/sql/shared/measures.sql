-- Select-list items: the revenue measures of a group.
sum(cents) / 100 AS total_revenue,
round(sum(cents) / count(cents)) / 100 AS avg_revenue,
count(*) AS transaction_count
