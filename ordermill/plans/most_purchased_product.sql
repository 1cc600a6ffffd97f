-- most_purchased_product: reference statement of what the report returns (DuckDB dialect).
SELECT m.product_name, count(*) AS times_purchased
FROM restaurant_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY m.product_name
ORDER BY times_purchased DESC, product_name ASC NULLS LAST
LIMIT 1
