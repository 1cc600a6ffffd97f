-- items_ordered: reference statement of what the report returns (DuckDB dialect).
SELECT count(pizza_id) AS no_of_pizzas FROM customer_orders
