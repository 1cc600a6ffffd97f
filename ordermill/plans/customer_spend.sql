-- customer_spend: reference statement of what the report returns (DuckDB dialect).
SELECT s.customer_id, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM restaurant_sales s LEFT JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
