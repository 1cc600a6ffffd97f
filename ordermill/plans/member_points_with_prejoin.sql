-- member_points_with_prejoin: reference statement of what the report returns (DuckDB dialect).
SELECT s.customer_id,
       CAST(sum(CASE WHEN s.order_date >= mb.join_date AND s.order_date < mb.join_date + INTERVAL 7 DAY
                     THEN m.price * 20
                     WHEN s.product_id = 1 THEN m.price * 20
                     ELSE m.price * 10 END) AS BIGINT) AS points
FROM restaurant_sales s
JOIN menu m ON s.product_id = m.product_id
JOIN loyalty_members mb ON s.customer_id = mb.customer_id
WHERE mb.join_date IS NOT NULL AND s.order_date IS NOT NULL AND s.order_date <= DATE '2021-01-31'
GROUP BY s.customer_id
