-- stream_hourly_volume: reference statement of what the report returns (DuckDB dialect).
SELECT date_trunc('hour', order_time) AS window_start,
       date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS pizza_ordered
FROM customer_orders GROUP BY 1, 2
