-- ingredient_usage: reference statement of what the report returns (DuckDB dialect).
WITH dispatch_rows AS (
    SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration, cancellation
    FROM runner_orders
),
dispatch AS (
    SELECT
        order_id,
        runner_id,
        CASE WHEN regexp_matches(pickup_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        CASE WHEN distance IS NULL OR distance IN ('', 'null') THEN NULL
             WHEN regexp_matches(trim(split_part(distance, 'km', 1)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN try_cast(trim(split_part(distance, 'km', 1)) AS DOUBLE) END AS distance_km,
        CASE WHEN duration IS NULL OR duration IN ('', 'null') THEN NULL
             WHEN regexp_matches(trim(split_part(duration, 'min', 1)), '^[+-]?[0-9]+$')
             THEN try_cast(trim(split_part(duration, 'min', 1)) AS INTEGER) END AS duration_min,
        coalesce(cancellation NOT IN ('', 'null'), false) AS cancelled
    FROM dispatch_rows
),
delivered AS (
    SELECT row_number() OVER () AS line, c.* FROM customer_orders c JOIN dispatch d ON c.order_id = d.order_id
    WHERE NOT d.cancelled
),
rtoks AS (
    SELECT pizza_id, 
           unnest(range(len(toks))) AS pos,
           unnest(toks) AS token
    FROM (
        SELECT pizza_id, 
               CASE WHEN toppings IS NULL OR toppings IN ('', 'null') THEN []::VARCHAR[]
                    ELSE string_split(toppings, ', ') END AS toks
        FROM pizza_recipes
    )
),
etoks AS (
    SELECT line, 
           unnest(range(len(toks))) AS pos,
           unnest(toks) AS token
    FROM (
        SELECT line, 
               CASE WHEN exclusions IS NULL OR exclusions IN ('', 'null') THEN []::VARCHAR[]
                    ELSE string_split(exclusions, ', ') END AS toks
        FROM delivered
    )
),
xtoks AS (
    SELECT line, 
           unnest(range(len(toks))) AS pos,
           unnest(toks) AS token
    FROM (
        SELECT line, 
               CASE WHEN extras IS NULL OR extras IN ('', 'null') THEN []::VARCHAR[]
                    ELSE string_split(extras, ', ') END AS toks
        FROM delivered
    )
),
known AS (SELECT topping_id FROM pizza_toppings),
recipe_ids AS (
    SELECT pizza_id, try_cast(token AS INTEGER) AS topping_id FROM rtoks
    WHERE regexp_matches(token, '^[0-9]+$') AND try_cast(token AS INTEGER) IN (SELECT topping_id FROM known)
),
excluded AS (
    SELECT DISTINCT line, try_cast(token AS INTEGER) AS topping_id FROM etoks
    WHERE regexp_matches(token, '^[0-9]+$') AND try_cast(token AS INTEGER) IN (SELECT topping_id FROM known)
),
uses AS (
    SELECT l.line, r.topping_id FROM delivered l JOIN recipe_ids r ON l.pizza_id = r.pizza_id
    WHERE NOT EXISTS (SELECT 1 FROM excluded e WHERE e.line = l.line AND e.topping_id = r.topping_id)
    UNION ALL
    SELECT line, try_cast(token AS INTEGER) FROM xtoks
    WHERE regexp_matches(token, '^[0-9]+$') AND try_cast(token AS INTEGER) IN (SELECT topping_id FROM known)
)
SELECT u.topping_id, t.topping_name, count(*) AS times_used
FROM uses u JOIN pizza_toppings t ON u.topping_id = t.topping_id
GROUP BY u.topping_id, t.topping_name
