-- avg_distance_by_customer: reference statement of what the report returns (DuckDB dialect).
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
oc AS (SELECT DISTINCT order_id, customer_id FROM customer_orders)
SELECT oc.customer_id, avg(d.distance_km) AS avg_km
FROM dispatch d LEFT JOIN oc ON d.order_id = oc.order_id
GROUP BY oc.customer_id
