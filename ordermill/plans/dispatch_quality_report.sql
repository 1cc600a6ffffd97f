-- dispatch_quality_report: reference statement of what the report returns (DuckDB dialect).
WITH r AS (
    SELECT *,
        CASE WHEN regexp_matches(pickup_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS p,
        CASE WHEN regexp_matches(trim(split_part(distance, 'km', 1)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN try_cast(trim(split_part(distance, 'km', 1)) AS DOUBLE) END AS dk,
        CASE WHEN regexp_matches(trim(split_part(duration, 'min', 1)), '^[+-]?[0-9]+$')
             THEN try_cast(trim(split_part(duration, 'min', 1)) AS INTEGER) END AS dm
    FROM runner_orders
), per_order AS (
    SELECT order_id, count(*) AS n FROM runner_orders GROUP BY order_id
)
SELECT 'pickup_time' AS field, 'missing' AS issue, count(*) FILTER (WHERE pickup_time IS NULL OR pickup_time IN ('', 'null')) AS rows FROM r
UNION ALL SELECT 'pickup_time', 'unreadable', count(*) FILTER (WHERE pickup_time NOT IN ('', 'null') AND p IS NULL) FROM r
UNION ALL SELECT 'distance', 'missing', count(*) FILTER (WHERE distance IS NULL OR distance IN ('', 'null')) FROM r
UNION ALL SELECT 'distance', 'unreadable', count(*) FILTER (WHERE distance NOT IN ('', 'null') AND dk IS NULL) FROM r
UNION ALL SELECT 'duration', 'missing', count(*) FILTER (WHERE duration IS NULL OR duration IN ('', 'null')) FROM r
UNION ALL SELECT 'duration', 'unreadable', count(*) FILTER (WHERE duration NOT IN ('', 'null') AND dm IS NULL) FROM r
UNION ALL SELECT 'runner_id', 'missing', count(*) FILTER (WHERE runner_id IS NULL) FROM r
UNION ALL SELECT 'runner_id', 'unknown', count(*) FILTER (WHERE runner_id IS NOT NULL AND runner_id NOT IN (SELECT runner_id FROM runners WHERE runner_id IS NOT NULL)) FROM r
UNION ALL SELECT 'order_id', 'repeated_row', coalesce(CAST(sum(n - 1) AS BIGINT), 0) FROM per_order
UNION ALL SELECT 'order_id', 'no_lines', count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM customer_orders)) FROM r
