WITH tx AS ({{shared/transactions}}),
sides AS (
    SELECT 'payment' AS comparison, if(payment_method = 'credit_card', cents, NULL) AS a,
           if(payment_method = 'cash', cents, NULL) AS b
    FROM tx
    UNION ALL
    SELECT 'weekend', if(isodow(event_time) >= 6, cents, NULL), if(isodow(event_time) >= 6, NULL, cents)
    FROM tx
    UNION ALL
    SELECT unnest(['payment', 'weekend']), NULL, NULL
)
SELECT comparison, count(a) AS n_a, count(b) AS n_b, (avg(a) - avg(b)) / 100 AS difference,
       sqrt(var_samp(a) / n_a + var_samp(b) / n_b) / 100 AS standard_error,
       difference / nullif(standard_error, 0) AS t
FROM sides
GROUP BY comparison
