-- order_line_labels: reference statement of what the report returns (DuckDB dialect).
WITH numbered AS (
    SELECT row_number() OVER () AS line, * FROM customer_orders
),
exc_toks AS (
    SELECT line, 
           unnest(range(len(toks))) AS pos,
           unnest(toks) AS token
    FROM (
        SELECT line, 
               CASE WHEN exclusions IS NULL OR exclusions IN ('', 'null') THEN []::VARCHAR[]
                    ELSE string_split(exclusions, ', ') END AS toks
        FROM numbered
    )
),
ext_toks AS (
    SELECT line, 
           unnest(range(len(toks))) AS pos,
           unnest(toks) AS token
    FROM (
        SELECT line, 
               CASE WHEN extras IS NULL OR extras IN ('', 'null') THEN []::VARCHAR[]
                    ELSE string_split(extras, ', ') END AS toks
        FROM numbered
    )
),
exc_names AS (
    SELECT k.line, string_agg(t.topping_name, ', ' ORDER BY k.pos) AS names
    FROM exc_toks k JOIN pizza_toppings t ON try_cast(k.token AS INTEGER) = t.topping_id
    WHERE regexp_matches(k.token, '^[0-9]+$') GROUP BY k.line
),
ext_names AS (
    SELECT k.line, string_agg(t.topping_name, ', ' ORDER BY k.pos) AS names
    FROM ext_toks k JOIN pizza_toppings t ON try_cast(k.token AS INTEGER) = t.topping_id
    WHERE regexp_matches(k.token, '^[0-9]+$') GROUP BY k.line
)
SELECT n.order_id,
       coalesce(p.pizza_name, '')
       || CASE WHEN e.names IS NULL THEN '' ELSE ' - Exlude ' || e.names END
       || CASE WHEN x.names IS NULL THEN '' ELSE ' - Extra ' || x.names END AS pizza_ordered
FROM numbered n
LEFT JOIN exc_names e ON n.line = e.line
LEFT JOIN ext_names x ON n.line = x.line
LEFT JOIN pizza_names p ON n.pizza_id = p.pizza_id
