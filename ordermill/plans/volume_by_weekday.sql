-- volume_by_weekday: reference statement of what the report returns (DuckDB dialect).
SELECT rpad(strftime(order_time, '%A'), 9, ' ') AS dow, CAST(dayofweek(order_time) AS INTEGER) AS dow2,
       count(*) AS pizza_ordered
FROM customer_orders GROUP BY 1, 2
