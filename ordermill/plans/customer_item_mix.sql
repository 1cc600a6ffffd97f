-- customer_item_mix: reference statement of what the report returns (DuckDB dialect).
SELECT customer_id,
       count(*) FILTER (WHERE pizza_id = 1) AS meatlovers,
       count(*) FILTER (WHERE pizza_id = 2) AS vegetarian
FROM customer_orders GROUP BY customer_id
