-- volume_by_weekday_hour: reference statement of what the report returns (DuckDB dialect).
SELECT CAST(dayofweek(order_time) AS INTEGER) AS dow2,
       CAST(hour(order_time) AS INTEGER) AS hod, count(*) AS pizza_ordered
FROM customer_orders GROUP BY 1, 2
