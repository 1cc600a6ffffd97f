-- orders_by_weekday: reference statement of what the report returns (DuckDB dialect).
WITH o AS (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY order_id)
SELECT strftime(t, '%A') AS day_name, CAST(dayofweek(t) AS INTEGER) AS dow2, count(*) AS orders
FROM o GROUP BY 1, 2
