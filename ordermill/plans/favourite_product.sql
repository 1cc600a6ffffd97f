-- favourite_product: reference statement of what the report returns (DuckDB dialect).
WITH counts AS (
    SELECT s.customer_id, m.product_name, count(*) AS n
    FROM restaurant_sales s JOIN menu m ON s.product_id = m.product_id
    GROUP BY s.customer_id, m.product_name
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_name ASC NULLS LAST) AS rn
    FROM counts
)
SELECT customer_id, product_name FROM ranked WHERE rn = 1
