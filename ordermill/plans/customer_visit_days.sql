-- customer_visit_days: reference statement of what the report returns (DuckDB dialect).
SELECT customer_id, count(DISTINCT order_date) AS visit_days
FROM restaurant_sales GROUP BY customer_id
