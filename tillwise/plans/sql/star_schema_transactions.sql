SELECT concat_ws('-', l_orderkey, l_linenumber, l_partkey, l_suppkey, quantity) AS transaction_id,
       c_name AS customer, r_name AS region, p_type AS category, unit_price, quantity,
       o_orderdate AS event_time,
       CASE o_orderstatus WHEN 'O' THEN 'credit_card' WHEN 'F' THEN 'cash' WHEN 'P' THEN 'debit_card'
       END AS payment_method,
       round(unit_price::VARCHAR::DECIMAL(27, 10) * quantity, 2)::DOUBLE AS revenue
FROM (
    SELECT *, if(isfinite(l_extendedprice), l_extendedprice, NULL) AS unit_price,
           try_cast(trunc(l_quantity) AS INT) AS quantity
    FROM lineitem
)
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
JOIN part ON l_partkey = p_partkey
