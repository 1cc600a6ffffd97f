-- first_purchase_after_join: reference statement of what the report returns (DuckDB dialect).
WITH ranked AS (
    SELECT s.customer_id, m.product_name,
           row_number() OVER (PARTITION BY s.customer_id ORDER BY s.order_date ASC, m.product_name ASC NULLS LAST) AS rn
    FROM restaurant_sales s
    JOIN menu m ON s.product_id = m.product_id
    JOIN loyalty_members mb ON s.customer_id = mb.customer_id
    WHERE mb.join_date IS NOT NULL AND s.order_date > mb.join_date
)
SELECT customer_id, product_name FROM ranked WHERE rn = 1
