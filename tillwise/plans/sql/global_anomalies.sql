SELECT id, transaction_id, customer, category, revenue, z FROM ({{shared/scored}}) WHERE abs(score) > 2
