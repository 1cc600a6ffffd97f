-- orphan_order_lines: reference statement of what the report returns (DuckDB dialect).
SELECT order_id, min(customer_id) AS customer_id, count(*) AS lines, min(order_time) AS first_order_time
FROM customer_orders
WHERE order_id NOT IN (SELECT order_id FROM runner_orders)
GROUP BY order_id
