-- points_by_product: reference statement of what the report returns (DuckDB dialect).
SELECT s.customer_id, m.product_name,
       CAST(sum(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS total_points
FROM restaurant_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id, m.product_name
