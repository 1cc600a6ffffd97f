-- unique_orders: reference statement of what the report returns (DuckDB dialect).
SELECT count(DISTINCT order_id) AS unique_orders FROM customer_orders
