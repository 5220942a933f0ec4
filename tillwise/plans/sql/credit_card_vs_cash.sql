SELECT *, round(credit_avg - cash_avg, 2) AS difference,
       CASE sign(credit_avg - cash_avg) WHEN 1 THEN 'credit_card' WHEN -1 THEN 'cash' ELSE 'equal'
       END AS higher
FROM (
    SELECT coalesce(max(avg_revenue) FILTER (by_card), 0) AS credit_avg,
           max(total_revenue) FILTER (by_card) AS credit_total,
           coalesce(max(transaction_count) FILTER (by_card), 0) AS credit_count,
           coalesce(max(avg_revenue) FILTER (NOT by_card), 0) AS cash_avg,
           max(total_revenue) FILTER (NOT by_card) AS cash_total,
           coalesce(max(transaction_count) FILTER (NOT by_card), 0) AS cash_count
    FROM (SELECT *, payment_method = 'credit_card' AS by_card FROM ({{payment_comparison}}))
)
