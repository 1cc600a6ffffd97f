-- volume_by_hour: reference statement of what the report returns (DuckDB dialect).
SELECT CAST(hour(order_time) AS INTEGER) AS hod, count(*) AS pizza_ordered
FROM customer_orders GROUP BY 1 ORDER BY pizza_ordered DESC, hod ASC
