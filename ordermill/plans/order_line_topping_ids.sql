-- order_line_topping_ids: reference statement of what the report returns (DuckDB dialect).
WITH exc AS (
    SELECT order_id, customer_id, pizza_id, order_time, 
           unnest(range(len(toks))) AS pos,
           unnest(toks) AS token
    FROM (
        SELECT order_id, customer_id, pizza_id, order_time, 
               CASE WHEN exclusions IS NULL OR exclusions IN ('', 'null') THEN []::VARCHAR[]
                    ELSE string_split(exclusions, ', ') END AS toks
        FROM customer_orders
    )
),
ext AS (
    SELECT order_id, customer_id, pizza_id, order_time, 
           unnest(range(len(toks))) AS pos,
           unnest(toks) AS token
    FROM (
        SELECT order_id, customer_id, pizza_id, order_time, 
               CASE WHEN extras IS NULL OR extras IN ('', 'null') THEN []::VARCHAR[]
                    ELSE string_split(extras, ', ') END AS toks
        FROM customer_orders
    )
)
SELECT order_id, customer_id, pizza_id, order_time, 'exclusions' AS list_name, CAST(pos AS INTEGER) AS pos,
       CASE WHEN regexp_matches(token, '^[0-9]+$') THEN try_cast(token AS INTEGER) END AS topping_id
FROM exc
UNION ALL
SELECT order_id, customer_id, pizza_id, order_time, 'extras', CAST(pos AS INTEGER),
       CASE WHEN regexp_matches(token, '^[0-9]+$') THEN try_cast(token AS INTEGER) END
FROM ext
