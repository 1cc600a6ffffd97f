-- load_pizza_catalog: reference statement of what the report returns (DuckDB dialect).
WITH toks AS (
    SELECT pizza_id, 
           unnest(range(len(toks))) AS pos,
           unnest(toks) AS token
    FROM (
        SELECT pizza_id, 
               CASE WHEN toppings IS NULL OR toppings IN ('', 'null') THEN []::VARCHAR[]
                    ELSE string_split(toppings, ', ') END AS toks
        FROM pizza_recipes
    )
)
SELECT k.pizza_id, n.pizza_name, CAST(k.pos AS INTEGER) AS pos,
       CASE WHEN regexp_matches(k.token, '^[0-9]+$') THEN try_cast(k.token AS INTEGER) END AS topping_id,
       t.topping_name
FROM toks k
LEFT JOIN pizza_toppings t ON t.topping_id = CASE WHEN regexp_matches(k.token, '^[0-9]+$') THEN try_cast(k.token AS INTEGER) END
LEFT JOIN pizza_names n ON k.pizza_id = n.pizza_id
