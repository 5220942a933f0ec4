SELECT * FROM ({{revenue_by_payment}}) WHERE payment_method IN ('credit_card', 'cash')
