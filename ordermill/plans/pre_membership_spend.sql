-- pre_membership_spend: reference statement of what the report returns (DuckDB dialect).
SELECT s.customer_id, m.product_name,
       CAST(sum(m.price) AS BIGINT) AS total_amount, count(*) AS total_items
FROM restaurant_sales s
JOIN menu m ON s.product_id = m.product_id
JOIN loyalty_members mb ON s.customer_id = mb.customer_id
WHERE mb.join_date IS NOT NULL AND s.order_date < mb.join_date
GROUP BY s.customer_id, m.product_name
