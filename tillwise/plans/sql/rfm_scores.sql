SELECT customer, max_date, recency_days, frequency, monetary, r, f, m, rfm_sum, rfm_cell
FROM ({{shared/segments}})
