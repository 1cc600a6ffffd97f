-- first_purchase: reference statement of what the report returns (DuckDB dialect).
WITH ranked AS (
    SELECT s.customer_id, m.product_name,
           row_number() OVER (PARTITION BY s.customer_id
                              ORDER BY s.order_date ASC NULLS LAST, m.product_name ASC NULLS LAST) AS rn
    FROM restaurant_sales s LEFT JOIN menu m ON s.product_id = m.product_id
)
SELECT customer_id, product_name FROM ranked WHERE rn = 1
