SELECT min(id) AS id, * EXCLUDE (id), count(*) AS copies FROM retail_transactions GROUP BY ALL
