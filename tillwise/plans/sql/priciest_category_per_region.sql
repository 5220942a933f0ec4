SELECT region, category, avg_revenue_per_unit FROM ({{category_price_ranks}}) WHERE category_rank = 1
