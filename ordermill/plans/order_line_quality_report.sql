-- order_line_quality_report: reference statement of what the report returns (DuckDB dialect).
WITH numbered AS (SELECT row_number() OVER () AS line, * FROM customer_orders),
etoks AS (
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
xtoks AS (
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
eflags AS (
    SELECT line,
           bool_or(NOT regexp_matches(token, '^[0-9]+$')) AS bad,
           bool_or(regexp_matches(token, '^[0-9]+$')
                   AND try_cast(token AS INTEGER) NOT IN (SELECT topping_id FROM pizza_toppings)) AS unknown
    FROM etoks GROUP BY line
),
xflags AS (
    SELECT line,
           bool_or(NOT regexp_matches(token, '^[0-9]+$')) AS bad,
           bool_or(regexp_matches(token, '^[0-9]+$')
                   AND try_cast(token AS INTEGER) NOT IN (SELECT topping_id FROM pizza_toppings)) AS unknown
    FROM xtoks GROUP BY line
),
t AS (
    SELECT n.*, e.bad AS ebad, e.unknown AS eunk, x.bad AS xbad, x.unknown AS xunk
    FROM numbered n LEFT JOIN eflags e ON n.line = e.line LEFT JOIN xflags x ON n.line = x.line
)
SELECT 'exclusions' AS field, 'empty' AS issue, count(*) FILTER (WHERE exclusions IS NULL OR exclusions IN ('', 'null')) AS rows FROM t
UNION ALL SELECT 'exclusions', 'bad_token', count(*) FILTER (WHERE ebad) FROM t
UNION ALL SELECT 'exclusions', 'unknown_topping', count(*) FILTER (WHERE eunk) FROM t
UNION ALL SELECT 'extras', 'empty', count(*) FILTER (WHERE extras IS NULL OR extras IN ('', 'null')) FROM t
UNION ALL SELECT 'extras', 'bad_token', count(*) FILTER (WHERE xbad) FROM t
UNION ALL SELECT 'extras', 'unknown_topping', count(*) FILTER (WHERE xunk) FROM t
UNION ALL SELECT 'pizza_id', 'missing', count(*) FILTER (WHERE pizza_id IS NULL) FROM t
UNION ALL SELECT 'pizza_id', 'unknown', count(*) FILTER (WHERE pizza_id IS NOT NULL AND pizza_id NOT IN (SELECT pizza_id FROM pizza_names)) FROM t
UNION ALL SELECT 'order_id', 'no_dispatch', count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM runner_orders)) FROM t
