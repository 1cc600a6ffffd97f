-- customer_delivery_summary: reference statement of what the report returns (DuckDB dialect).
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
lines AS (
    SELECT
        order_id, customer_id, pizza_id,
        CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
        CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras,
        order_time
    FROM customer_orders
),
per_order AS (
    SELECT customer_id, order_id, count(*) AS pizzas,
           count(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS changed,
           min(order_time) AS first_time, max(order_time) AS last_time
    FROM lines GROUP BY customer_id, order_id
)
SELECT p.customer_id,
       count(*) AS orders,
       CAST(sum(p.pizzas) AS BIGINT) AS pizzas,
       count(*) FILTER (WHERE d.order_id IS NOT NULL AND NOT d.cancelled) AS delivered_orders,
       CAST(sum(p.changed) AS BIGINT) AS changed_pizzas,
       min(p.first_time) AS first_order_time,
       max(p.last_time) AS last_order_time,
       avg(d.distance_km) AS avg_km
FROM per_order p LEFT JOIN dispatch d ON p.order_id = d.order_id
GROUP BY p.customer_id
