-- runner_scorecard: reference statement of what the report returns (DuckDB dialect).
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
o AS (SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY order_id),
ids AS (
    SELECT runner_id FROM runners WHERE runner_id IS NOT NULL
    UNION SELECT runner_id FROM dispatch WHERE runner_id IS NOT NULL
),
fig AS (
    SELECT d.runner_id,
           count(*) AS orders,
           count(*) FILTER (WHERE NOT d.cancelled) AS delivered,
           sum(d.distance_km) FILTER (WHERE NOT d.cancelled) AS total_km,
           avg(d.distance_km * 60 / d.duration_min) FILTER (WHERE NOT d.cancelled AND d.duration_min <> 0) AS avg_km_per_hour,
           avg((epoch_us(d.pickup_time) - epoch_us(o.order_time)) / 1000000.0 / 60) AS avg_pickup_minutes
    FROM dispatch d LEFT JOIN o ON d.order_id = o.order_id
    WHERE d.runner_id IS NOT NULL
    GROUP BY d.runner_id
)
SELECT i.runner_id,
       r.runner_id IS NOT NULL AS registered,
       r.registration_date,
       coalesce(f.orders, 0) AS orders,
       coalesce(f.delivered, 0) AS delivered,
       CASE WHEN coalesce(f.orders, 0) > 0 THEN f.delivered / f.orders::DOUBLE END AS success_rate,
       f.total_km, f.avg_km_per_hour, f.avg_pickup_minutes
FROM ids i
LEFT JOIN runners r ON i.runner_id = r.runner_id
LEFT JOIN fig f ON i.runner_id = f.runner_id
