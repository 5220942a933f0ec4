SELECT * REPLACE (revenue_rank::INT AS revenue_rank) FROM ({{rank_in_group}}) WHERE revenue_rank <= 2
