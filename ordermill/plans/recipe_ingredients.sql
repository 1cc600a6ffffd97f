-- recipe_ingredients: reference statement of what the report returns (DuckDB dialect).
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
SELECT k.pizza_id, string_agg(t.topping_name, ', ' ORDER BY k.pos) AS ingredients
FROM toks k JOIN pizza_toppings t ON try_cast(k.token AS INTEGER) = t.topping_id
WHERE regexp_matches(k.token, '^[0-9]+$')
GROUP BY k.pizza_id
ORDER BY k.pizza_id
