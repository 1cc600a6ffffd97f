-- top_exclusions: reference statement of what the report returns (DuckDB dialect).
WITH toks AS (
    SELECT 
           unnest(range(len(toks))) AS pos,
           unnest(toks) AS token
    FROM (
        SELECT 
               CASE WHEN exclusions IS NULL OR exclusions IN ('', 'null') THEN []::VARCHAR[]
                    ELSE string_split(exclusions, ', ') END AS toks
        FROM customer_orders
    )
),
counted AS (
    SELECT t.topping_name, count(*) AS no_of_times
    FROM toks k JOIN pizza_toppings t ON try_cast(k.token AS INTEGER) = t.topping_id
    WHERE regexp_matches(k.token, '^[0-9]+$')
    GROUP BY t.topping_name
)
SELECT topping_name, no_of_times FROM counted ORDER BY no_of_times DESC, topping_name ASC LIMIT 1
