-- points_by_customer: reference statement of what the report returns (DuckDB dialect).
SELECT s.customer_id,
       CAST(sum(CASE WHEN s.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS total_points
FROM restaurant_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
ORDER BY total_points DESC NULLS LAST, customer_id ASC NULLS LAST
