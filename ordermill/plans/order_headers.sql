-- order_headers: reference statement of what the report returns (DuckDB dialect).
SELECT order_id, count(*) AS pizza_ordered, min(order_time) AS order_time
FROM customer_orders GROUP BY order_id
