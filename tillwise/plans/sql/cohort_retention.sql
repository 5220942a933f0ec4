WITH dated AS (
    SELECT *, min(event_time) OVER (PARTITION BY customer) AS first_time
    FROM ({{shared/transactions}})
    WHERE customer IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (
    SELECT strftime(first_time, '%Y-%m') AS cohort_month,
           date_diff('month', first_time, event_time)::INT AS months_since,
           count(DISTINCT customer) AS active_customers, sum(cents) / 100 AS total_revenue
    FROM dated
    GROUP BY ALL
)
SELECT cohort_month, c.months_since, start.active_customers AS cohort_size, c.active_customers,
       c.active_customers / cohort_size AS retention, c.total_revenue
FROM cohorts c
JOIN (FROM cohorts WHERE months_since = 0) start USING (cohort_month)
