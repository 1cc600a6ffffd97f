-- load_restaurant_sales: reference statement of what the report returns (DuckDB dialect).
SELECT customer_id, order_date, product_id
FROM restaurant_sales
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
