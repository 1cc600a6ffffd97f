-- orphan_dispatch_rows: reference statement of what the report returns (DuckDB dialect).
SELECT DISTINCT order_id, runner_id, coalesce(cancellation NOT IN ('', 'null'), false) AS cancelled
FROM runner_orders
WHERE order_id NOT IN (SELECT order_id FROM customer_orders)
