-- daily_delivery_kpis: reference statement of what the report returns (DuckDB dialect).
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
o AS (SELECT order_id, count(*) AS pizzas, min(order_time) AS t FROM customer_orders GROUP BY order_id)
SELECT CAST(o.t AS DATE) AS order_date,
       count(*) AS orders,
       CAST(sum(o.pizzas) AS BIGINT) AS pizzas,
       count(*) FILTER (WHERE d.order_id IS NULL) AS undispatched_orders,
       count(*) FILTER (WHERE d.order_id IS NOT NULL AND NOT d.cancelled) AS delivered_orders,
       count(*) FILTER (WHERE d.order_id IS NOT NULL AND d.cancelled) AS cancelled_orders,
       avg(d.distance_km) FILTER (WHERE NOT d.cancelled) AS avg_distance_km,
       avg(d.duration_min) FILTER (WHERE NOT d.cancelled) AS avg_duration_min
FROM o LEFT JOIN dispatch d ON o.order_id = d.order_id
GROUP BY 1
