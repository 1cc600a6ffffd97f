-- clean_order_lines: reference statement of what the report returns (DuckDB dialect).
WITH lines AS (
    SELECT
        order_id, customer_id, pizza_id,
        CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
        CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras,
        order_time
    FROM customer_orders
)
SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time,
       exclusions IS NOT NULL OR extras IS NOT NULL AS has_change,
       exclusions IS NOT NULL AND extras IS NOT NULL AS has_both
FROM lines
